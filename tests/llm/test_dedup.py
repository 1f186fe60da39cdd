import hashlib
import re

import pytest

from tests.llm.helpers import DOCS, ODD, documents
from tests.oracle import assert_same
from tripmart.llm import dedup, rows


def brute(pairs):
    shas = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for _, t in pairs]
    out = []
    for (i, _), sha in zip(pairs, shas):
        ids = [j for (j, _), s in zip(pairs, shas) if s == sha]
        known = [j for j in ids if j is not None]
        out.append((i, min(known) if known else None, len(ids), sha))
    return out


@pytest.mark.parametrize("fan_in", [2, 8])
def test_odd_rows_against_brute_force(spark, fan_in):
    got = dedup.exact_duplicates(documents(spark, ODD).repartition(7), fan_in=fan_in).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=key) == sorted(brute(ODD), key=key)
    # Exactly one row of every group stays, also where a row is repeated with its id.
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_matches_sql(spark, sf_small, duck_small):
    assert assert_same(dedup.run_exact_duplicates(spark, sf_small), duck_small, dedup.EXACT_DUPLICATES_SQL) > 0


def test_empty_table_and_clashing_columns(spark):
    assert dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    clash = documents(spark, ODD).selectExpr("*", "1 AS run", "2 AS entry", "3 AS first")
    assert dedup.exact_duplicates(clash).count() == len(ODD)


def test_row_keys_select_the_same_rows_again(spark, sf_small):
    docs = rows.with_row_key(rows.read_documents(spark, sf_small))
    kept = dedup.exact_duplicates(docs, carry=rows.ROW_KEY).filter("kept")
    left = rows.keep_rows(docs, kept)
    assert left.count() == kept.count() == left.select("text").distinct().count()
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
