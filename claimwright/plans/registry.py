"""Catalog of named queries: name -> function ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from claimwright.plans import alert_jobs, claim_jobs, pending_jobs, prep_jobs, review_jobs, routing_jobs, stream_jobs

NAMED_QUERIES = {
    "parse_alert_feed": alert_jobs.parse_alert_feed,
    "latest_bill": alert_jobs.latest_bill,
    "close_rebilled_alerts": alert_jobs.close_rebilled_alerts,
    "close_listed_alerts": alert_jobs.close_listed_alerts,
    "reassign_alerts": alert_jobs.reassign_alerts,
    "open_alert_report": alert_jobs.open_alert_report,
    "alert_status_summary": alert_jobs.alert_status_summary,
    "delete_alerts_loaded_on": alert_jobs.delete_alerts_loaded_on,
    "evolve_alerts_schema": alert_jobs.evolve_alerts_schema,
    "alerts_snapshot_restore": alert_jobs.alerts_snapshot_restore,
    "alert_feed_replay": alert_jobs.alert_feed_replay,
    "ingest_alerts": alert_jobs.ingest_alerts,
    "enrich_alerts": alert_jobs.enrich_alerts,
    "bill_history": alert_jobs.bill_history,
    "alert_intake": alert_jobs.alert_intake,
    "alert_resolution": alert_jobs.alert_resolution,
    "read_claim_lines": claim_jobs.read_claim_lines,
    "parse_name_corrections": claim_jobs.parse_name_corrections,
    "parse_address_corrections": claim_jobs.parse_address_corrections,
    "read_resolved_ids": claim_jobs.read_resolved_ids,
    "triage_loss_date": claim_jobs.triage_loss_date,
    "expand_zip4": claim_jobs.expand_zip4,
    "repair_tax_id": claim_jobs.repair_tax_id,
    "copy_loss_date_key": claim_jobs.copy_loss_date_key,
    "diagnosis_fill": claim_jobs.diagnosis_fill,
    "unknown_diagnoses": claim_jobs.unknown_diagnoses,
    "claim_change_set": claim_jobs.claim_change_set,
    "normalize_claims": claim_jobs.normalize_claims,
    "correct_last_names": claim_jobs.correct_last_names,
    "divert_address_fixes": claim_jobs.divert_address_fixes,
    "claim_cleaning": claim_jobs.claim_cleaning,
    "claim_corrections": claim_jobs.claim_corrections,
    "account_status": pending_jobs.account_status,
    "pending_worklist": pending_jobs.pending_worklist,
    "worklist_view": pending_jobs.worklist_view,
    "facility_xref": pending_jobs.facility_xref,
    "hold_summary": pending_jobs.hold_summary,
    "hold_summary_approx": pending_jobs.hold_summary_approx,
    "repair_city_state": pending_jobs.repair_city_state,
    "reconcile_charges": pending_jobs.reconcile_charges,
    "resolve_facility_name": pending_jobs.resolve_facility_name,
    "trim_zip5": pending_jobs.trim_zip5,
    "close_pending_accepted": pending_jobs.close_pending_accepted,
    "close_pending_rejected": pending_jobs.close_pending_rejected,
    "close_rejected_accepted": pending_jobs.close_rejected_accepted,
    "flag_sync": pending_jobs.flag_sync,
    "pending_repair": pending_jobs.pending_repair,
    "held_bill_cycle": pending_jobs.held_bill_cycle,
    "fax_by_carrier": routing_jobs.fax_by_carrier,
    "fax_by_party": routing_jobs.fax_by_party,
    "fax_by_state": routing_jobs.fax_by_state,
    "fax_by_claim_prefix": routing_jobs.fax_by_claim_prefix,
    "fax_fill": routing_jobs.fax_fill,
    "assign_edi_payer": routing_jobs.assign_edi_payer,
    "reroute_to_fax": routing_jobs.reroute_to_fax,
    "fax_history": routing_jobs.fax_history,
    "fax_usage_approx": routing_jobs.fax_usage_approx,
    "faxed_claims": routing_jobs.faxed_claims,
    "party_comparison": routing_jobs.party_comparison,
    "state_fax_upsert": routing_jobs.state_fax_upsert,
    "claim_lines_stream": stream_jobs.claim_lines_stream,
    "alert_feed_stream": stream_jobs.alert_feed_stream,
    "rebilled_alerts_stream": stream_jobs.rebilled_alerts_stream,
    "alert_catch_up": alert_jobs.alert_catch_up,
    "delivery_outcomes": review_jobs.delivery_outcomes,
    "paid_contact_report": review_jobs.paid_contact_report,
    "payload_profile": review_jobs.payload_profile,
    "similar_carriers": review_jobs.similar_carriers,
    "suggest_addresses": review_jobs.suggest_addresses,
    "receivables_aging": review_jobs.receivables_aging,
    "double_billed_services": review_jobs.double_billed_services,
    "backlog_by_day": review_jobs.backlog_by_day,
    "patient_index": review_jobs.patient_index,
    "claim_versions": claim_jobs.claim_versions,
    "run_metrics": review_jobs.run_metrics,
    "daily_claim_prep": prep_jobs.daily_claim_prep,
}
