"""Tests for CSV reading and writing, checked against Python's csv module. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from tests.builders import (
    HEADER,
    make_dataframe,
    record,
    make_trip_csv,
    make_upload,
    write_files,
)
from tests.comparing import assert_same_rows, to_tuples
from tripkit.schemas import RAW_TRIP, UPLOAD
from tripkit.session import session_settings
from tripkit.sources import blocks
from tripkit.sources.dataset import read_table
from tripkit.sources.trip_files import (
    extract_raw_fields,
    read_trip_files,
    explode_csv_records,
    write_trip_files,
)
from tripkit.sources.uploads import land_uploads, landed_upload_id, read_uploads

# Use tiny blocks so that records and quoted line breaks frequently span block boundaries.
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "257",
    "spark.sql.files.openCostInBytes": "1",
}
SMALL_ARROW_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


@pytest.fixture(
    params=[{}, SMALL_PARTITIONS_CONF | SMALL_ARROW_BATCHES_CONF],
    ids=["whole", "in blocks"],
)
def whole_and_in_blocks(spark, request):
    with session_settings(spark, request.param):
        yield


def parse_csv_with_python(text: str) -> list[tuple]:
    rows = [
        fields
        for fields in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if fields
    ]
    column_names = [
        name.lower().replace("departure_time", "datetime")
        for name in (rows[0] if rows else [])
    ]
    records = []
    for fields in rows[1:]:
        fields_by_name = dict(reversed(list(zip(column_names, fields))))
        records.append(
            (
                *(fields_by_name.get(name) or None for name in RAW_TRIP.names),
                len(fields) - len(column_names),
            )
        )
    return records


@pytest.fixture(scope="module")
def uploads(spark, odd_dir):
    return read_table(spark, odd_dir, "trip_files")


@pytest.fixture(scope="module")
def expected(uploads):
    texts = to_tuples(uploads.select("upload_id", "csv_text"))
    return [
        (upload_id, *fields)
        for upload_id, text in texts
        for fields in parse_csv_with_python(text)
    ]


@pytest.fixture(scope="module")
def inbox(uploads, tmp_path_factory):
    landing_dir = str(tmp_path_factory.mktemp("files") / "in box é")
    land_uploads(uploads, landing_dir)
    return landing_dir


def read_inbox(spark, landing_dir):
    return read_trip_files(spark, landing_dir).select(
        landed_upload_id(), *RAW_TRIP.names, "surplus_fields"
    )


def test_uploads_are_landed_byte_for_byte(uploads, inbox):
    landed_files = {path.name: path.read_bytes() for path in Path(inbox).iterdir()}
    assert landed_files == {
        f"upload-{row.upload_id}.csv": row.csv_text.encode()
        for row in uploads.collect()
    }


def test_read_uploads_matches_reference_parser(uploads, expected):
    assert_same_rows(read_uploads(uploads), expected)


def test_parsed_records_are_independent_of_block_size(
    spark, inbox, expected, whole_and_in_blocks
):
    assert_same_rows(read_inbox(spark, inbox), expected)


def test_reads_large_files_without_broadcast(spark, inbox, expected, without_broadcast):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert_same_rows(read_inbox(spark, inbox), expected)


@pytest.mark.parametrize("block_bytes", ["128m", "200", "61"])
def test_unescaped_quotes_and_multiline_fields_parse_consistently_across_block_sizes(
    spark, tmp_path, block_bytes
):
    rng = random.Random(2)
    fragments = [
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        '5" nail',
        '"two\nlines"',
        "é",
        "\ufeff",
        "plain text",
    ]
    headers = [
        HEADER,
        "\ufeff" + "\n" * 70 + HEADER,
        '"a note' + "\nthat goes on" * 9 + '",region',
    ]
    texts = [
        f"{headers[i % 3]}\n" + "".join(rng.choices(fragments, k=80)) for i in range(12)
    ]
    texts.append(make_trip_csv(record('5" nail'), *[record('"two\nlines"')] * 3))
    input_dir = write_files(
        tmp_path, **{f"upload-{i}": text for i, text in enumerate(texts)}
    )

    uploads = make_dataframe(
        spark, UPLOAD, [make_upload(*id_and_text) for id_and_text in enumerate(texts)]
    )
    unsplit_df = extract_raw_fields(
        explode_csv_records(uploads.select("upload_id", "csv_text"))
    )
    assert unsplit_df.filter("upload_id = 12").count() == 4
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": block_bytes} | SMALL_ARROW_BATCHES_CONF,
    ):
        actual_df = (
            read_trip_files(spark, input_dir)
            .select(landed_upload_id(), "*")
            .select(*unsplit_df.columns)
        )
        assert_same_rows(actual_df, unsplit_df)


def test_oversized_record_raises_error_with_file_name(
    spark, tmp_path, monkeypatch, whole_and_in_blocks
):
    monkeypatch.setattr(blocks, "MAX_RECORD_BYTES", 500)
    input_dir = write_files(
        tmp_path, endless=make_trip_csv(record('"' + "line\n" * 200 + '"'))
    )
    with pytest.raises(
        Exception, match="endless.csv has a record of more than 500 bytes"
    ):
        read_trip_files(spark, input_dir).collect()


def test_record_can_span_multiple_blocks(spark, tmp_path, whole_and_in_blocks):
    text = make_trip_csv(
        record("A"), record('"' + 'line, with ""quotes""\r\n\n' * 60 + '"'), record("B")
    )
    records_df = read_trip_files(spark, write_files(tmp_path, long=text))
    assert_same_rows(
        records_df.drop("source_file", "record_no"), parse_csv_with_python(text)
    )


def test_long_quoted_field_is_not_truncated(spark):
    region = 'a "quote", and\n' * 100_000
    text = make_trip_csv(record('"' + region.replace('"', '""') + '"'))
    assert to_tuples(
        read_uploads(make_dataframe(spark, UPLOAD, [make_upload(1, text)])).select(
            "region"
        )
    ) == [(region,)]


def test_unbalanced_quotes_do_not_drop_records(spark, tmp_path, whole_and_in_blocks):
    regions = ["A", '5" nail', "B", '7" nail', "C", '"never closed', "D"]
    input_dir = write_files(tmp_path, stray=make_trip_csv(*map(record, regions)))
    parsed_regions = [
        region
        for (region,) in to_tuples(read_trip_files(spark, input_dir).select("region"))
    ]
    assert len(parsed_regions) == len(regions) and set("ABCD") <= set(parsed_regions)


def test_reads_compressed_files_and_subdirectories(
    spark, tmp_path, whole_and_in_blocks
):
    write_files(tmp_path / "day=1", plain=make_trip_csv(record("A")))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_trip_csv(record("B")).encode())
    )
    assert_same_rows(
        read_trip_files(spark, str(tmp_path)).select("region"), [("A",), ("B",)]
    )


def test_write_overwrites_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "export")
    write_trip_files(make_dataframe(spark, RAW_TRIP, [("old",)] * 20), output_dir)
    write_trip_files(
        make_dataframe(spark, RAW_TRIP, [(' a,"b"\r\n ',), ()]), output_dir
    )
    texts = [path.read_bytes().decode() for path in Path(output_dir).glob("*.csv")]
    assert all(text.startswith(HEADER + "\n") for text in texts)
    regions = [fields[:1] for text in texts for fields in parse_csv_with_python(text)]
    assert_same_rows(regions, [(' a,"b"\r\n ',), (None,)])


@pytest.mark.parametrize("block_bytes", ["128m", "4k"])
def test_round_trip_preserves_special_characters(spark, tmp_path, block_bytes):
    rng = random.Random(1)
    characters = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "1",
        "\0",
        "\x85",
        "\u2028",
        "\ufeff",
        "é",
    ]
    rows = [
        tuple(
            "".join(rng.choices(characters, k=rng.randrange(5))) or None
            for _ in RAW_TRIP
        )
        for _ in range(5000)
    ]
    write_trip_files(make_dataframe(spark, RAW_TRIP, rows), str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        assert_same_rows(
            read_trip_files(spark, str(tmp_path)).select(*RAW_TRIP.names), rows
        )
    texts = (path.read_bytes().decode() for path in tmp_path.glob("*.csv"))
    assert_same_rows(
        [fields[:-1] for text in texts for fields in parse_csv_with_python(text)], rows
    )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError):
        write_trip_files(make_dataframe(spark, RAW_TRIP, []), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()
