import csv
import math
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loomcast.errors import InputError
from loomcast.operators.frames import create_small_df
from loomcast.plans import ingestion
from loomcast.queries import loading
from loomcast.queries.folder import DataFolder
from loomcast.sources import delivered, keyed, outputs, schemas
from loomcast.sources.tables import read_history, read_table
from tests.support import (
    assert_same_rows,
    create_history_df,
    read_rows,
    collect_rows,
    session_settings,
    collect_sorted_tuples,
    make_week_row,
    write_tables,
)


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key int, text string")


def create_lines_df(spark, **files):
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in lines.items()
    ]
    schema = "line_id bigint, file_name string, line_no int, raw_line string"
    return create_small_df(
        spark, ((line_id, *row) for line_id, row in enumerate(rows)), schema
    )


def test_new_version_replaces_table_only_if_write_succeeds(spark, tmp_path):
    first_version_df = outputs.write_table(pairs(spark, (1, "old")), tmp_path)
    outputs.write_table(pairs(spark, (2, "new")), tmp_path)

    def write_and_fail(folder):
        pairs(spark, (3, "half")).write.parquet(folder)
        raise OSError("stopped")

    with pytest.raises(OSError):
        outputs.publish(spark, tmp_path, write_and_fail)
    assert collect_sorted_tuples(read_table(spark, tmp_path)) == [(2, "new")]
    assert collect_sorted_tuples(first_version_df) == [(1, "old")]
    with pytest.raises(OSError):
        outputs.publish(spark, tmp_path / "never_finished", write_and_fail)
    with pytest.raises(InputError, match="Found no table"):
        read_table(spark, tmp_path / "never_finished")


def test_csv_export_preserves_types_nulls_and_special_characters(spark, tmp_path):
    df = pairs(spark, (1, None), (2, ""), (None, ' a,"b"\n\\é '))
    outputs.export_csv(df, tmp_path)
    assert_same_rows(read_table(spark, tmp_path), df)


def test_raw_csv_columns_are_mapped_by_header(spark, tmp_path):
    values = {
        **make_week_row(2**40, 5, 1.5, fabric='"a;""b"""', num_stores="12.0"),
        "extra": "x",
    }
    columns = ["extra", *reversed(schemas.HISTORY.names)]
    header = ";".join(columns).replace("iso_year", "year").upper()
    path = tmp_path / "train.csv"
    path.write_text(
        f"{header}\n{';'.join(str(values.get(name, '')) for name in columns)}\n"
    )
    assert_same_rows(
        read_history(spark, path),
        create_history_df(
            spark, make_week_row(2**40, 5, 1.5, fabric='a;"b"', num_stores=12)
        ),
    )


def test_reading_processed_csv_normalizes_column_names_and_keeps_dates_as_strings(
    spark, tmp_path
):
    path = tmp_path / "processed.csv"
    path.write_text("ID,year,phase_in,R,has_plus_sizes\n7,2021,2021-03-01,0.5,True\n")
    expected = {
        "id": 7,
        "iso_year": 2021,
        "phase_in": "2021-03-01",
        "r": 0.5,
        "has_plus_sizes": True,
    }
    assert collect_rows(read_table(spark, path)) == [expected]


def test_error_lists_missing_columns(spark, tmp_path):
    create_history_df(spark).drop("family", "archetype", "price").write.parquet(
        str(tmp_path / "history")
    )
    with pytest.raises(InputError, match="lacks the columns family, price"):
        read_history(spark, tmp_path / "history")


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_BEFORE_COMPACTION", 3)
    table = keyed.KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs(spark, (1, "a"), (1, "a"), (2, "b"), (2, "c")))
    for batch_id in range(1, 5):
        table.upsert(
            pairs(spark, (2, f"change {batch_id}"), (10 + batch_id, "added")), batch_id
        )
        table.upsert(pairs(spark, (1, "replayed")), batch_id)
        inserted_rows = [(10 + i, "added") for i in range(1, batch_id + 1)]
        assert collect_sorted_tuples(table.read()) == [
            (1, "a"),
            (1, "a"),
            (2, f"change {batch_id}"),
            *inserted_rows,
        ]
    assert [
        version.number for version in outputs.list_active_versions(spark, tmp_path)
    ] == [3, 4]
    assert_same_rows(read_table(spark, tmp_path), table.read())
    keys_df = pairs(spark, (2, ""), (12, "")).select("key")
    assert collect_sorted_tuples(table.read_matching(keys_df)) == [
        (2, "change 4"),
        (12, "added"),
    ]


def parse_value(text, field):
    dtype = field.dataType.simpleString()
    if not text or dtype == "string":
        return text or None
    if dtype == "boolean":
        return bool(["false", "true"].index(text.lower()))
    if (
        dtype == "double"
        and re.fullmatch(r"[-+.0-9eE]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    limit = 2**31 if dtype == "int" else 2**63
    valid_range = range(1, 54) if field.name == "num_week_iso" else range(-limit, limit)
    if re.fullmatch(r"-?[0-9]+", text) and int(text) in valid_range:
        return int(text)
    raise ValueError(text)


def parse_line(line, columns, schema):
    null_row = dict.fromkeys(schema.names)
    try:
        fields = list(
            zip(
                columns,
                next(csv.reader([line], delimiter=";", strict=True)),
                strict=True,
            )
        )
    except (csv.Error, ValueError):
        return {"status": "field_count", **null_row}
    try:
        values = {
            field.name: parse_value(dict(reversed(fields)).get(field.name), field)
            for field in schema
        }
    except ValueError:
        return {"status": "bad_value", **null_row}
    if any(values[field.name] is None and not field.nullable for field in schema):
        return {"status": "missing_value", **null_row}
    return {"status": "ok", **values}


@pytest.mark.parametrize(
    "load, table, schema",
    [
        (loading.ingest_history_files, "history_lines", schemas.HISTORY),
        (loading.ingest_catalogue_files, "catalogue_lines", schemas.CATALOGUE),
    ],
    ids=["history", "catalogue"],
)
def test_raw_line_parsing_matches_csv_module(spark, sample_dir, load, table, schema):
    lines = [
        {**row, "raw_line": (row["raw_line"] or "").removesuffix("\r")}
        for row in read_rows(sample_dir, table)
    ]
    headers = {
        row["file_name"]: row["raw_line"].lstrip("\ufeff").lower()
        for row in lines
        if row["line_no"] == 1
    }
    expected = (
        {
            "line_id": row["line_id"],
            **parse_line(row["raw_line"], headers[row["file_name"]].split(";"), schema),
        }
        for row in lines
        if row["line_no"] > 1 and row["raw_line"]
    )
    assert_same_rows(load(spark, sample_dir), expected)


def test_each_file_is_parsed_with_its_own_header(spark):
    # Synthetic lines, most of them deliberately malformed.
    body = ['1;90;"a;b";TRUE;x;9\r', "", None, "\r"]
    body += ["1;90;a;true", '1;90;"a;true;x;9', "x;90;;true;x;9", "1;90;;true;;"]
    lines_df = create_lines_df(
        spark,
        first=dict(
            enumerate(
                ["\ufeffID;id_season;Family;has_plus_sizes;note;id\r", *body], start=1
            )
        ),
        second={1: "family;has_plus_sizes;price;id_season;id", 2: " c ;false;1e1;91;2"},
        headless={2: "3;90;a;true"},
    )
    parsed_df = delivered.parse_by_header(lines_df, schemas.CATALOGUE)
    assert collect_sorted_tuples(
        parsed_df, "line_id", "status", "id", "family", "price"
    ) == [
        (1, "ok", 1, "a;b", None),
        (5, "field_count", None, None, None),
        (6, "field_count", None, None, None),
        (7, "bad_value", None, None, None),
        (8, "missing_value", None, None, None),
        (10, "ok", 2, " c ", 10.0),
        (11, "field_count", None, None, None),
    ]


def test_history_lines_require_valid_iso_week(spark):
    def make_line(week_no):
        return ";".join(
            str(make_week_row(1, week_no, 2.0).get(name, ""))
            for name in schemas.HISTORY.names
        )

    parsed_df = delivered.parse_by_position(
        create_lines_df(
            spark, file={2: make_line(0), 3: make_line(53), 4: make_line(54)}
        ),
        schemas.HISTORY,
    )
    assert collect_sorted_tuples(parsed_df, "line_no", "status") == [
        (2, "bad_value"),
        (3, "ok"),
        (4, "bad_value"),
    ]


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    for file_name in "ab":
        Path(tmp_path, file_name).write_bytes(
            "".join(f"{line_no}\r\n" for line_no in range(1, 3001)).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        lines_df = delivered.read_text_files(spark, tmp_path)
    assert collect_sorted_tuples(lines_df, "line_no", "raw_line") == [
        (line_no, f"{line_no}\r") for line_no in range(1, 3001) for _ in "ab"
    ]


def test_ingestion_rerun_adds_only_new_lines(spark, tmp_path):
    first_file = dict(
        enumerate(
            ["id;id_season;family;has_plus_sizes", "1;90;a;true", "1;90;a;true", "cut"],
            start=1,
        )
    )
    ingestion.ingest_catalogue(create_lines_df(spark, first=first_file), tmp_path)
    ingestion.ingest_catalogue(
        create_lines_df(
            spark, first=first_file, second={1: first_file[1], 2: "2;90;a;true"}
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(
        read_table(spark, tmp_path / "rows", schemas.CATALOGUE), "id"
    ) == [(1,), (1,), (2,)]
    assert collect_sorted_tuples(read_table(spark, tmp_path / "quarantine")) == [
        ("first", 4, "cut", "field_count")
    ]


def test_incremental_and_replayed_upserts_match_single_upsert(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    reports = read_rows(awkward_dir, "weekly_feed")
    partial_feed = DataFolder(
        spark, write_tables(tmp_path / "part", weekly_feed=reports[:200])
    ).feed_location
    for feed in (partial_feed, data.feed_location, partial_feed):
        merged_df = ingestion.upsert_weekly_reports(
            spark, data.history_location, feed, tmp_path / "out"
        )
    assert_same_rows(
        merged_df.drop("outcome"),
        loading.upsert_weekly_reports(spark, awkward_dir).drop("outcome"),
    )
    invalid_ids = {
        row["report_id"]
        for row in reports
        if None in row.values() or row["num_week_iso"] in (0, 54)
    }
    quarantine_df = read_table(spark, tmp_path / "out" / "quarantine")
    assert sorted(row["report_id"] for row in collect_rows(quarantine_df)) == sorted(
        invalid_ids
    )
    assert collect_sorted_tuples(
        quarantine_df.filter(F.col("num_week_iso") == 54).select("reason").distinct()
    ) == [("bad_week",)]
