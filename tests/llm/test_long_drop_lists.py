"""Tests that drop lists too large to broadcast fall back to a shuffle join with the same result."""

from functools import partial

import pytest

from sizerun.llm import exact_dedup, near_dedup
from sizerun.operators.joins import broadcast_if_few
from tests.llm.corpus import document_table, random_text

TEXTS = (
    random_text(0, 200),
    random_text(0, 200),
    random_text(0, 200) + " more",
    random_text(1, 200),
    None,
)


@pytest.mark.parametrize(
    ("module", "drop", "kept"),
    [
        (exact_dedup, exact_dedup.drop_exact_duplicates, [0, 2, 3, 4]),
        (near_dedup, near_dedup.drop_near_duplicates, [0, 3, 4]),
    ],
)
def test_drops_duplicates_without_broadcast_join(
    spark, configure, monkeypatch, module, drop, kept
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(
        module, "broadcast_if_few", partial(broadcast_if_few, max_rows=0)
    )
    result_df = drop(
        spark.createDataFrame(document_table(TEXTS, list(range(len(TEXTS)))))
    )
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()
