"""Test streaming deduplication against brute force, including restarts and digest collisions."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sizerun.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpus import ODD_TEXTS, document_table, random_text, split_words

LONG_TEXT = random_text(0, 100_000)

BATCHES = (
    [
        (5, "a b"),
        (6, "ab"),
        (7, "cd"),
        (None, "x y"),
        (8, LONG_TEXT),
        *enumerate(ODD_TEXTS, 20),
    ],
    [
        (9, "a\n b"),
        (1, "c d"),
        (2, "c\td"),
        (3, "x y"),
        (3, "x y"),
        (4, "AB"),
        (10, LONG_TEXT + " "),
    ],
    [(11, "cd"), (12, "a b"), (None, "alone"), (13, LONG_TEXT[:-1] + "!")],
)


def write_batch(landing_dir, batch_index):
    ids, texts = zip(*BATCHES[batch_index], strict=True)
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        document_table(texts, ids), landing_dir / f"crawl [{batch_index}].parquet"
    )


def compute_expected_decisions(batches) -> Counter:
    groups = {}
    for batch in batches:
        for doc_id, text in batch:
            sort_key = (-len(text or ""), doc_id is None, doc_id)
            groups.setdefault("".join(split_words(text)), []).append(sort_key)
    return Counter(
        (sort_key[2], min(group)[2], len(group), rank == 0)
        for group in groups.values()
        for rank, sort_key in enumerate(sorted(group))
    )


def collect_decisions(job: ExactDeduplicator) -> Counter:
    return Counter(tuple(row[:4]) for row in job.decisions().collect())


def test_state_survives_restarts_and_batch_replay(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"

    def run_job() -> ExactDeduplicator:
        job = ExactDeduplicator(spark, str(landing_dir), str(job_dir))
        job.catch_up()
        return job

    write_batch(landing_dir, 0)
    assert collect_decisions(run_job()) == compute_expected_decisions(BATCHES[:1])
    for commit in (job_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    write_batch(landing_dir, 1)
    write_batch(landing_dir, 2)
    job = run_job()

    assert collect_decisions(job) == compute_expected_decisions(BATCHES)
    duplicate_of = {
        row.doc_id: row.first_id for row in job.ledger().filter("is_copy").collect()
    }
    assert (duplicate_of[1], duplicate_of[11]) == (7, 7)
    assert "RocksDB" in (job_dir / "checkpoint" / "offsets" / "1").read_text()


def test_digest_collisions_do_not_merge_distinct_documents(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    for batch_index in range(len(BATCHES)):
        write_batch(tmp_path / "landing", batch_index)
    job = ExactDeduplicator(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        files_per_batch=2,
        digest=lambda content: (F.length(content) % 2).cast("string").cast("binary"),
    )
    job.catch_up()
    assert collect_decisions(job) == compute_expected_decisions(BATCHES)
