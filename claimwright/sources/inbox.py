"""Raw text drops as numbered lines, and parsers for each kind of drop.

Every drop is a set of rows ``(file_name, line_no, line, loaded_at)``.  The
kind of a file is told by its name:

* ``claims_*``       claim payloads as JSON lines among log noise
* ``alerts_*``       sectioned clearinghouse alert feed (owner headers)
* ``corrections_*``  last-name and address correction log
* ``resolved_*``     lists of resolved claim ids
* ``CCC_L_*``        provider rosters of customer CCC in layout L (a, b, c)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.functions import payload as P
from claimwright.functions.text import empty_to_null, file_date, strip_ws
from claimwright.operators.windows import fill_down

CLAIM_LINE = r"^\s{0,6}\{"
ALERT_DETAIL = r"^\s+\d{7}"
NAME_LINE = r"^(\d+) \| "
ADDRESS_LINE = r"^I(\d+)\|"
RESOLVED_ID = r"(?U)^(\d+)(?:\W|$)"
ROSTER_FILE = r"^(\d{3})_([A-Za-z])_"
# JSON options: single-quoted text is not JSON and must fail to parse
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_PAIR = rf"\s*+{_STRING}\s*+:\s*+(?:{_STRING}|{_NUMBER}|true|false|null)\s*+"
# one object whose values are all scalars, with nothing after it
FLAT_OBJECT = rf"^\s*+\{{(?:{_PAIR}(?:,{_PAIR})*+|\s*+)\}}\s*+$"
NUMBER_VALUE = rf"([{{,]\s{{0,9}}{_STRING}\s*+:\s*+)({_NUMBER})"
JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def read_text_drop(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files into ``(file_name, line_no, line, loaded_at)``.

    Files are read with the splittable text source, so a large file is read
    by many tasks.  A line's number is the number of lines in the earlier
    splits of its file plus its position inside its own split: splits are
    numbered by their byte offset (``_metadata.file_block_start``) and rows
    keep their order inside a split.  The arrival time is the file's
    modification time.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("__blk"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "__blk").agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["file_name", "__blk"], "inner")
    line_no = F.col("__before") + (F.col("__pos") - F.col("__first")) + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line", "loaded_at")


def files_of(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(prefix))


# ---------------------------------------------------------------- alert feed

def parse_alert_feed(lines: DataFrame) -> DataFrame:
    """Alert rows from sectioned feeds ``alerts_*``.

    A detail line is whitespace then 7 digits; any other line, stripped, is
    the owner of the detail lines after it (a blank line makes it empty,
    before any header it is NULL).  The ids before the first ``-`` are
    ``pm_sk, src_sk, pat_acct``; the note is the rest with every ``-``
    deleted and ``" > "`` written as ``" - "``; the code is ``277-`` plus the
    note up to its last ``" -"``.  One row per detail line.
    """
    feed = files_of(lines, "alerts_").select("file_name", "line_no", "line")
    is_detail = F.col("line").rlike(ALERT_DETAIL)
    marked = feed.withColumn("__hdr", F.when(~is_detail, strip_ws("line")))
    owned = fill_down(marked, "file_name", "line_no", "__hdr", "assigned")
    details = owned.filter(is_detail)
    ids = F.split(F.substring_index(F.col("line"), "-", 1), ",")
    after = F.expr("substr(line, instr(line, '-') + 1)")
    note = F.regexp_replace(strip_ws(F.replace(after, F.lit("-"), F.lit(""))), r"\s+>\s+", " - ")
    out = details.select(
        "file_name",
        "line_no",
        file_date("file_name").alias("feed_date"),
        "assigned",
        strip_ws(F.get(ids, 0)).try_cast("bigint").alias("pm_sk"),
        strip_ws(F.get(ids, 1)).try_cast("bigint").alias("src_sk"),
        strip_ws(F.get(ids, 2)).alias("pat_acct"),
        note.alias("note"),
    )
    code = F.when(F.col("note").contains(" -"), F.concat(F.lit("277-"), F.regexp_extract("note", r"^(.*) -", 1)))
    return out.withColumn("code", code)


ALERT_KEY = ["pm_sk", "src_sk", "pat_acct", "note", "code"]


def first_occurrences(feed: DataFrame) -> DataFrame:
    """One row per distinct alert key with the owner and feed date of its first
    occurrence (by feed date, then file name, then line number)."""
    order = F.struct(F.col("feed_date"), F.col("file_name"), F.col("line_no"))
    return feed.groupBy(*ALERT_KEY).agg(
        F.min_by(F.struct("assigned", "feed_date"), order).alias("__f")
    ).select(*ALERT_KEY, F.col("__f.assigned").alias("assigned"), F.col("__f.feed_date").alias("feed_date"))


# ---------------------------------------------------------- correction log

def _last_per_id(df: DataFrame) -> DataFrame:
    """Keep the last line per id text (files by arrival, then name; lines by number)."""
    order = F.struct(F.col("loaded_at"), F.col("file_name"), F.col("line_no"))
    vals = [c for c in df.columns if c not in ("id", "loaded_at", "file_name", "line_no")]
    return df.groupBy("id").agg(F.max_by(F.struct(*vals), order).alias("__v")).select(
        F.col("id").try_cast("bigint").alias("pm_sk"), "id", *[F.col(f"__v.{c}").alias(c) for c in vals])


def name_fixes(lines: DataFrame) -> DataFrame:
    """Every insured last-name fix ``ID | OLD (changed to NEW)`` of the correction logs.

    NEW runs from the first ``changed to `` to the last ``)``; a NEW holding
    ``[`` (such as ``[check]``) is a note to a person, not a name, and is skipped.
    """
    log = files_of(lines, "corrections_")
    new = strip_ws(F.regexp_extract("line", r"changed to (.*)\)", 1))
    return log.filter(F.col("line").rlike(NAME_LINE) & F.col("line").rlike(r"changed to .*\)")).select(
        F.regexp_extract("line", NAME_LINE, 1).alias("id"),
        new.alias("last_name"), "loaded_at", "file_name", "line_no",
    ).filter(~F.col("last_name").contains("["))


def parse_name_corrections(lines: DataFrame) -> DataFrame:
    """The last insured last-name fix per claim id."""
    return _last_per_id(name_fixes(lines))


def _address_value(marker: str) -> F.Column:
    v = strip_ws(F.regexp_extract("line", marker + r"([^,)]*)", 1))
    return empty_to_null(F.regexp_replace(v, r"^to ", ""))


def address_fixes(lines: DataFrame) -> DataFrame:
    """Every insured address fix ``I<ID>|... (to add zip Z, to change addr1 A, ...)`` of the correction logs.

    Each value ends before the next ``,`` or ``)``; one leading ``to `` is
    dropped and an empty value is NULL.  Lines that add no zip give nothing.
    """
    log = files_of(lines, "corrections_").filter(F.col("line").rlike(ADDRESS_LINE) & F.col("line").contains("to add zip "))
    return log.select(
        F.regexp_extract("line", ADDRESS_LINE, 1).alias("id"),
        _address_value("to add zip ").alias("zip"),
        _address_value("to change addr1 ").alias("addr1"),
        _address_value("to change city ").alias("city"),
        _address_value("to change state ").alias("state"),
        "loaded_at", "file_name", "line_no",
    )


def parse_address_corrections(lines: DataFrame) -> DataFrame:
    """The last insured address fix with a zip per claim id."""
    return _last_per_id(address_fixes(lines).filter(F.col("zip").isNotNull()))


# --------------------------------------------------------------- resolved

def read_resolved_ids(lines: DataFrame, by_day: bool = False) -> DataFrame:
    """Distinct claim ids from ``resolved_*`` lists: leading digits followed by a
    non-word character or the end of the line.  With ``by_day``, per ``day`` of the file name."""
    lst = files_of(lines, "resolved_").filter(F.col("line").rlike(RESOLVED_ID))
    day = [file_date("file_name").alias("day")] if by_day else []
    return lst.select(F.regexp_extract("line", RESOLVED_ID, 1).try_cast("bigint").alias("pm_sk"), *day).filter(
        F.col("pm_sk").isNotNull()).distinct()


# ------------------------------------------------------------ claim lines

def parse_payload(text: F.Column) -> F.Column:
    """Parse one flat JSON object into the payload map (NULL when malformed).

    String values are kept as written, numbers and booleans as their JSON
    text, JSON null as NULL; with a repeated key the last value wins.
    """
    quoted = F.regexp_replace(text, NUMBER_VALUE, '$1"$2"')  # or numbers would be rewritten, 1.50 as 1.5
    # as the element of an array, the parsed map has a name and isn't parsed again wherever it is used
    parsed = F.transform(F.array(F.from_json(quoted, "map<string,string>", JSON_OPTIONS)), P.last_value_wins)
    return F.when(text.rlike(FLAT_OBJECT), F.get(parsed, 0))


def read_claim_lines(lines: DataFrame, strip_quotes: bool = False) -> DataFrame:
    """Claim payloads from ``claims_*`` logs.

    A candidate line has at most 6 whitespace characters before ``{``; other
    lines are log noise.  With ``strip_quotes`` every ``'`` is deleted first.
    Returns ``file_name, line_no, valid, pm_sk, content, line, loaded_at``.
    """
    cand = files_of(lines, "claims_").filter(F.col("line").rlike(CLAIM_LINE))
    text = F.replace(F.col("line"), F.lit("'"), F.lit("")) if strip_quotes else F.col("line")
    # exploding one element keeps later filters on the payload from parsing every line a second time
    parsed = cand.select("*", F.explode(F.array(parse_payload(text))).alias("content"))
    vx = P.get("content", "vx_pm_sk")
    pm = F.when(vx.rlike(r"^[+-]?\d+$"), vx.try_cast("bigint"))
    return parsed.select(
        "file_name", "line_no", F.col("content").isNotNull().alias("valid"), pm.alias("pm_sk"),
        "content", "line", "loaded_at")


# ----------------------------------------------------------------- rosters

def _clean(c: F.Column, drop: str = "") -> F.Column:
    v = strip_ws(c)
    if drop:
        v = F.translate(v, drop, "")
    return empty_to_null(v)


def read_rosters(lines: DataFrame) -> DataFrame:
    """Provider roster rows from files ``CCC_L_*`` (customer CCC, layout L).

    Layout a: ``taxid|provider|npi|address|phone`` (trailing fields optional);
    b: a header line, then CSV whose last three fields are tax id, NPI and
    taxonomy, the rest being the provider; c: ``taxid|provider``.  Fields are
    stripped; tax ids and addresses lose ``-``; providers lose ``,`` ``'``
    ``-``; phones lose ``(`` ``)`` ``-`` and spaces; empty becomes NULL.
    One row per non-blank line, repeats kept.
    """
    r = lines.filter(F.col("file_name").rlike(ROSTER_FILE)).withColumns({
        "cust_id": F.regexp_extract("file_name", ROSTER_FILE, 1).try_cast("int"),
        "layout": F.lower(F.regexp_extract("file_name", ROSTER_FILE, 2)),
    })
    r = r.filter(strip_ws("line") != "").filter(~((F.col("layout") == "b") & (F.col("line_no") == 1)))
    pipe = F.split(F.col("line"), r"\|")
    csv = F.split(F.col("line"), ",")
    n = F.size(csv)
    is_b = F.col("layout") == "b"
    taxid = F.when(is_b, F.get(csv, n - 3)).otherwise(F.get(pipe, 0))
    provider = F.when(is_b, F.when(n > 3, F.array_join(F.slice(csv, 1, F.greatest(n - 3, F.lit(1))), ","))).otherwise(F.get(pipe, 1))
    is_a = F.col("layout") == "a"
    npi = F.when(is_b, F.get(csv, n - 2)).when(is_a, F.get(pipe, 2))
    addr = F.when(is_a, F.get(pipe, 3))
    phone = F.when(is_a, F.get(pipe, 4))
    taxonomy = F.when(is_b, F.get(csv, n - 1))
    return r.select(
        "file_name", "line_no", "cust_id", "layout",
        _clean(taxid, "-").alias("billing_provider_taxid"),
        _clean(provider, ",'-").alias("billing_provider"),
        _clean(npi).alias("billing_provider_npi"),
        _clean(addr, "-").alias("billing_provider_addr"),
        _clean(phone, "()- ").alias("billing_provider_phone"),
        _clean(taxonomy).alias("billing_provider_taxonomy"),
        "loaded_at",
    )
