"""Tests for JSON feed parsing, CSV I/O, delivery logs and the shared workspace."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sizerun.jobs.export import export_catalog
from sizerun.sources import json_feed, workspace
from sizerun.sources.csv_folders import TRIMMED_DIALECT, read_csv, write_csv
from sizerun.sources.delivery_log import DeliveryLog, UpsertLog
from sizerun.sources.replay import split_into_deliveries
from tests.builders import feed_lines, make_dataframe, sort_rows, values
from tests.feed_model import parse_line


def create_feed_lines_df(spark, *lines):
    return make_dataframe(spark, "feed_lines", feed_lines(lines))


def test_parsing_preserves_original_value_formatting(spark):
    line = (
        '{ "mrp" : 39.50, "rating":-0, "review_count":1E+400, "color":[ "a 1", 2.10, {"k": true} ],'
        ' "description":" 5\\" \\u00e9\\\\", "retailer":null, "Category":"x" }'
    )
    columns = (
        "mrp",
        "rating",
        "review_count",
        "color",
        "description",
        "retailer",
        "category",
    )
    assert values(
        json_feed.parse_records(create_feed_lines_df(spark, line)), *columns
    ) == [("39.50", "-0", "1E+400", '["a 1",2.10,{"k":true}]', ' 5" é\\', None, None)]


def test_parsing_matches_python_parser_on_fuzzed_lines(spark):
    # Apply up to three random mutations to each synthetic line.
    rng, fuzzed_lines = random.Random(0), []
    valid_lines = [
        '{"mrp":-10.50e+1,"color":"a\\"1\\\\","x":[1,{"y":null}],"rating":true}',
        '[ {"mrp":0}, {"color":[2.0,"\\u0041"],"x":"\\n"} ]',
    ]
    for _ in range(20_000):
        chars = list(rng.choice(valid_lines))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            noise = rng.choices('[]{},:"\\01.e-+ \t', k=rng.randint(0, 2))
            chars[pos : pos + rng.randint(0, 2)] = noise
        fuzzed_lines.append("".join(chars))
    fields = ("mrp", "color", "rating")
    expected = [
        (line_id, pos, *map(record.get, fields), line if records is None else None)
        for line_id, (line, records) in enumerate(
            zip(fuzzed_lines, map(parse_line, fuzzed_lines), strict=True)
        )
        for pos, record in enumerate([{}] if records is None else records)
    ]
    feed_df = create_feed_lines_df(spark, *fuzzed_lines)
    assert (
        values(json_feed.parse_records(feed_df, fields).drop("file_name")) == expected
    )
    counts = dict(values(json_feed.infer_schema(feed_df), "field_name", "n_present"))
    assert counts[json_feed.CORRUPT_FIELD] == sum(
        row[-1] is not None for row in expected
    )


def test_long_line_is_not_truncated(spark):
    line = '{"description":"' + '\\"1' * 200_000 + '","mrp":1.10}'
    parsed_df = json_feed.parse_records(create_feed_lines_df(spark, line))
    assert values(parsed_df.select(F.length("description"), "mrp")) == [
        (400_000, "1.10")
    ]


def test_equivalent_json_records_are_deduplicated(spark):
    equivalent_lines = [
        '{"mrp":1.50,"box":{"a":1,"b":2},"id":7}',
        '[{"id":"7", "gone":null, "box":{"b":2, "a":1}, "mrp":"1.50"}]',
        '{"id":8,"mrp":1.50,"box":{"a":1,"b":2},"id":7}',
    ]
    equivalent_lines.append(
        '{"mrp":1.50,"box":{"_":null,"a":"1","b":2,"c":null,"d":null},"id":7}'
    )
    nested_field_lines = ['{"color":{"b":1,"a":2}}', '{"color":{"a":2,"b":1}}']
    distinct_lines = [
        equivalent_lines[0].replace("1.50", "1.5"),
        equivalent_lines[0].replace("id", "ID"),
        r'{"x":"{\"a\":1,\"b\":2}"}',
        r'{"x":"{\"b\":2,\"a\":1}"}',
    ]
    deduplicated_df = json_feed.parse_distinct_records(
        create_feed_lines_df(
            spark, *equivalent_lines, *nested_field_lines, *distinct_lines
        )
    )
    assert values(deduplicated_df, "copies") == [(1,), (1,), (1,), (1,), (2,), (4,)]


def test_strings_are_not_parsed_as_other_json_types(spark):
    texts = [
        "true",
        "[1]",
        "{}",
        "12",
        "\ufdd0",
        "\ufdd1x",
        'a\ufdd0\ufdd1b"c',
        "\ufdd05",
        "\\u",
    ]
    lines = [
        json.dumps({"color": text, "mrp": {text: [text, 1.5]}}, ensure_ascii=escaped)
        for text in texts
        for escaped in (True, False)
    ]
    lines += ['{"color":"tru\\u0065","mrp":{"a":1,"b":2}}', '{"n":' + "1" * 1_200 + "}"]
    feed_df = create_feed_lines_df(spark, *lines, '{"x":{"a":1,"a":2}}')
    parsed_rows = values(json_feed.parse_records(feed_df), "line_id", "color", "mrp")
    assert [row[1:] for row in parsed_rows[:-1]] == [
        (record.get("color"), record.get("mrp"))
        for line in lines
        for record in parse_line(line)
    ]
    assert values(json_feed.infer_schema(feed_df), "field_name", "inferred_type") == [
        ("color", "string"),
        ("mrp", "struct"),
        ("n", "double"),
        ("x", "struct"),
    ]


def test_reads_nested_objects_as_structs_with_inferred_or_explicit_schema(
    spark, tmp_path
):
    text = '{"ship":{"days":2,"a b":1}}\n{"ship":{"days":2.5,"a b":"x","free":true},"n":"?"}'
    (tmp_path / "feed.json").write_text(text)
    assert values(json_feed.read_feed(spark, str(tmp_path)).select("ship.*")) == [
        ("1", 2.0, None),
        ("x", 2.5, True),
    ]
    explicit_schema_df = json_feed.read_feed(
        spark, str(tmp_path), "n int, ship struct<free boolean>"
    )
    assert values(explicit_schema_df.select("n", "ship.free")) == [
        (None, None),
        (None, True),
    ]


def test_reads_and_profiles_feed_with_thousands_of_keys(spark, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    wide_record = {f"key{i:04d}": i for i in range(2_100)}
    (tmp_path / "feed" / "a.json").write_text(
        json.dumps(wide_record) + '\n{"total_sizes":"42D"}'
    )
    feed_df = json_feed.read_feed(spark, f"{tmp_path}/feed")
    assert feed_df.columns == [*wide_record, "total_sizes"]
    assert values(feed_df, "key2099", "total_sizes") == [(None, "42D"), (2099, None)]
    export_catalog(spark, f"{tmp_path}/feed", f"{tmp_path}/star").show()
    assert "key2099" in capsys.readouterr().out
    assert spark.read.csv(f"{tmp_path}/star/raw_columns", header=True).count() == 2_101


def test_csv_options_override_default_dialect(spark, tmp_path):
    df = make_dataframe(
        spark, "a string, b string, c string, d string", [(' 5" ', " ", None, "a\\b")]
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"), **TRIMMED_DIALECT)
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text() == 'a,b,c,d\n"5\\"","",,a\\b\n'


def test_reads_feed_files_with_inferred_schema(spark, tmp_path):
    # The last line is intentionally truncated.
    text = (
        '{"n":1,"x":1,"tags":[1]}\r\n\r\n[{"n":2,"x":2.5,"ok":true},{"n":null}]\n{"n":'
    )
    (tmp_path / "feed.json").write_bytes(text.encode())
    feed_df = json_feed.read_feed(spark, str(tmp_path))
    assert feed_df.dtypes == [
        ("_corrupt_record", "string"),
        ("n", "bigint"),
        ("ok", "boolean"),
        ("tags", "array<bigint>"),
        ("x", "double"),
    ]
    assert values(feed_df) == [
        (None, None, None, None, None),
        (None, 1, None, [1], 1.0),
        (None, 2, True, None, 2.5),
        ('{"n":', None, None, None, None),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " x ",
        "\\N",
        "null",
        '"',
        '""',
        '",',
        "a,b",
        "a\\",
        '\\"',
        "#x",
        "a\r\nb",
        "\r",
        "\n",
        "\t",
        "\x00",
        "\N{BYTE ORDER MARK}x",
        "🌸",
        "long " * 10_000,
    ]
    schema = "first string, at int, last string"
    rows = [(text, i, text) for i, text in enumerate(texts)]
    write_csv(make_dataframe(spark, schema, rows), str(tmp_path / "out"))
    assert values(read_csv(spark, str(tmp_path / "out"), schema)) == sort_rows(rows)


def test_failed_delivery_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path), "id bigint")
    log.append(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        log.append(
            spark.range(1).withColumn("id", F.raise_error("stopped").cast("bigint"))
        )
    assert (log.next_number(), values(log.read())) == (1, [(0,), (1,)])
    log.write(spark.range(5, 6), 1)
    log.write(spark.range(5, 6), 1)
    assert values(log.read()) == [(0,), (1,), (5,)]
    assert values(log.read(before=1)) == [(0,), (1,)]


def test_snapshots_reduce_rows_read_without_changing_results(
    spark, tmp_path, configure
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    schema = "key string, value int"
    log = UpsertLog(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected_states = [{}]
    for delivery_number, key in enumerate(["a", None, "a", "b", None, "a"]):
        log.append(make_dataframe(spark, schema, [(key, delivery_number)]))
        expected_states.append({**expected_states[-1], key: delivery_number})
    assert [dict(values(log.read(before))) for before in range(7)] == expected_states
    assert log.history().count() == 4


@pytest.mark.parametrize(
    "arrivals", [[], [7], [1, 1, 2], [-(2**63), -1, 0, 5, 2**63 - 1]]
)
def test_replay_delivers_rows_exactly_once_in_order(spark, arrivals):
    archive_df = make_dataframe(
        spark, "at bigint", [(arrival,) for arrival in arrivals]
    )
    deliveries = split_into_deliveries(archive_df, F.col("at"), 3)
    assert [
        arrival for delivery_df in deliveries for (arrival,) in values(delivery_df)
    ] == arrivals


def test_staging_uses_configured_shared_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={workspace.SHARED_FOLDER_SETTING: f"{tmp_path}/"},
        sparkContext=spark.sparkContext,
    )
    assert Path(workspace.new_folder(session, "stage")).parent == tmp_path


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_release_deletes_only_staging_tables(spark, tmp_path):
    staged_df = workspace.materialize(spark.range(3))
    external_df = workspace.write_table(spark.range(3), str(tmp_path / "given"))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (staged_df, external_df)
    ]
    workspace.release(staged_df, external_df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_scope_deletes_only_tables_materialized_in_scope(spark):
    tables = [workspace.materialize(spark.range(1))]
    with workspace.scratch_scope():
        tables.append(workspace.materialize(spark.range(1)))
    tables.append(workspace.materialize(spark.range(1)))
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in tables]
    assert [file.exists() for file in files] == [True, False, True]


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    expected = [
        (i, name, f"line {i}") for i in range(1, 200) for name in ("a.json", "b.json")
    ]
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text("".join(f"line {i}\n" for i in range(1, 200)))
    assert values(json_feed.read_numbered_lines(spark, str(tmp_path))) == expected
