import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from claimwright.llm.subwords import WORD_TOKENIZER
from claimwright.llm.token_files import read_token_files, token_checksums, write_token_files
from tests.llm.made_up import documents, prose

TEXTS = {5: prose(1, 400), 3: None, 9: "", 1: "It's\tÉté  99%!! ok\r\n\n<|endoftext|> é", 7: "x" * 5_000, 8: prose(2, 9_000)}


def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}


def test_round_trip_in_id_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, TEXTS, part_start="clash"), path)
    back = read_token_files(spark, path).orderBy("doc_id").collect()
    want, start = expected(), 0
    for row, i in zip(back, sorted(TEXTS), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (i, start, len(want[i]), want[i])
        start += len(want[i])
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(read_token_files(spark, path)).collect()}
    assert sums == {i: zlib.crc32(np.array(ids, dtype="<u4").tobytes()) for i, ids in want.items()}


def test_files_have_page_indexes_and_compact_encodings(spark, tmp_path):
    path = tmp_path / "tokens"
    write_token_files(documents(spark, TEXTS, partitions=1), str(path))
    group = next(pq.ParquetFile(f).metadata.row_group(0) for f in sorted(path.glob("part-*.parquet")) if pq.ParquetFile(f).metadata.num_rows)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["part_start"].encodings


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, {}), path)
    assert token_checksums(read_token_files(spark, path)).collect() == []
