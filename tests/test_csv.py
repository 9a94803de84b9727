"""Test CSV reading and writing against Python's csv module."""

import csv
import io
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import conditions, duck
from tests.awkward import TEXTS
from tests.records import create_df, hospital, collect_values
from wardbook.plans import loads
from wardbook.schema import ADMISSIONS, HOSPITALS
from wardbook.sources import csv_files, csv_reading, extracts
from wardbook.sources.csv_reading import BYTE_ORDER_MARK


def parse_csv(text, columns):
    records = csv.DictReader(
        io.StringIO(text.lstrip(f"\r\n{BYTE_ORDER_MARK}"), newline="")
    )
    return [tuple(record.get(name) or None for name in columns) for record in records]


def assert_scan_matches_python(spark, data_dir):
    expected = Counter(
        (file["file_id"], *record)
        for file in duck.run_sql(data_dir, "FROM admission_files")
        for record in parse_csv(file["content"], ADMISSIONS.columns)
    )
    assert expected
    assert Counter(collect_values(loads.csv_scan(spark, data_dir))) == expected


def random_csv_extract(rng):
    header = rng.sample(
        [*ADMISSIONS.columns, "loaded_at", "ADMISSION_ID"], rng.randint(2, 15)
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    field_counts = [len(header)] * 3 + [0, 2, len(header) + 2, len(header)]
    writer.writerows([header, *(rng.choices(TEXTS, k=count) for count in field_counts)])
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


def test_scans_sample_extracts(spark, sample_dir):
    assert_scan_matches_python(spark, sample_dir)


@pytest.mark.parametrize("large_from", [csv_reading.LARGE_FILE_BYTES, 400, 1])
def test_scans_edge_case_extracts(spark, folder_of, monkeypatch, large_from):
    monkeypatch.setattr(csv_reading, "LARGE_FILE_BYTES", large_from)
    rng = Random(3)
    contents = [
        "",
        "admission_id",
        '\n\r\nadmission_id\n""\n \nA\r\nA\n',
        f'{BYTE_ORDER_MARK}admission_id,los_days\nA,5" tall\n',
        'admission_id\n"' + '""x,\n' * 20_000 + '"',
        "admission_id,los_days\r\nA1,5\r\nB1,7\nB2,8\nA2,5\r\n",
        "admission_id,los_days\nA1,5\r\n   \r\nA2,5\r\n",
        'los_days,"two\nlines",admission_id,\r\n5,x,A1,\n',
        *(random_csv_extract(rng) for _ in range(20)),
    ]
    files = [
        {"file_id": n, "file_name": "_same", "content": c}
        for n, c in enumerate(contents, -3)
    ]
    assert_scan_matches_python(spark, folder_of(admission_files=files).root)


def test_unpacks_and_scans_extracts_on_remote_file_system(spark, remote_folder):
    archive = [
        {"file_id": file_id, "content": f"a,b\r\n{file_id},x"} for file_id in (1, 2)
    ]
    extracts.unpack(
        create_df(spark, "admission_files", archive), f"{remote_folder}/files"
    )
    df = extracts.scan(spark, f"{remote_folder}/files", ["b", "a"])
    result_df = df.withColumn(
        "id", F.regexp_extract("source_file", extracts.FILE_ID_PATTERN, 1)
    )
    assert sorted(collect_values(result_df, "id", "a", "b")) == [
        ("1", "1", "x"),
        ("2", "2", "x"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_export_round_trip_preserves_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = Counter(
        tuple(
            None if row[name] in (None, "") else str(row[name])
            for name in ADMISSIONS.columns
        )
        for row in duck.run_sql(data_dir, "FROM admissions")
    )
    assert Counter(collect_values(loads.csv_sink(spark, data_dir))) == expected


def test_export_overwrites_previous_output_and_is_readable_by_csv_module(
    spark, tmp_path
):
    output_dir = tmp_path / "hospitals.csv"
    csv_files.export_table(
        create_df(spark, "hospitals", [hospital("old")]), HOSPITALS, str(output_dir)
    )
    df = create_df(spark, "hospitals", [hospital(text, city=text) for text in TEXTS])
    csv_files.export_table(df, HOSPITALS, str(output_dir))
    texts = [part.read_bytes().decode() for part in output_dir.glob("part-*")]
    actual = Counter(
        record for text in texts for record in parse_csv(text, ["hospital_id", "city"])
    )
    assert actual == Counter((text or None, text or None) for text in TEXTS)


def test_exporting_empty_table_writes_no_files(spark, tmp_path):
    csv_files.export_table(
        create_df(spark, "hospitals", []), HOSPITALS, str(tmp_path / "out")
    )
    assert not list(tmp_path.iterdir())
    assert csv_files.read_export(spark, HOSPITALS, str(tmp_path / "out")).isEmpty()


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        csv_files.export_table(
            create_df(spark, "hospitals", [hospital()]), HOSPITALS, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("cell", ['a, "b"', 'a"\n"b', "a\r\n" * 30])
def test_large_file_is_partitioned_even_with_multiline_fields(
    spark, tmp_path, in_small_splits, line_end, cell
):
    records = [(str(i), cell) for i in range(600)]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("key", "cell"), *records])
    df = csv_reading.read(spark, [file.name], ["key", "cell"])
    actual = collect_values(
        df.withColumn("task", F.spark_partition_id()), "key", "cell", "task"
    )
    assert Counter(row[:2] for row in actual) == Counter(records)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(records) / 4
    )


@pytest.mark.parametrize("large_from", [csv_reading.LARGE_FILE_BYTES, 1])
def test_records_and_line_numbers_match_csv_module_on_fuzzed_input(
    spark, tmp_path, as_if_large, monkeypatch, large_from
):
    monkeypatch.setattr(csv_reading, "LARGE_FILE_BYTES", large_from)
    rng, expected = Random(4), []
    for i in range(12):
        # Generate deliberately malformed CSV with stray and unclosed quotes.
        fragments = rng.choices(
            ['"', ",", "\n", "\r\n", "é", " "], [i, 4, 4, 2, 6, 1], k=900
        )
        text = "\n" * 5 * i + "a,b\r\n" + "".join(fragments) + '",x"\n'
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
        reader = csv.reader(io.StringIO(text, newline=""))
        records = [(reader.line_num, *row, None) for row in reader if row]
        expected += [(line, a or None, b or None) for line, a, b, *_ in records[1:]]
    with conditions.settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        result_df = csv_reading.read(spark, [str(tmp_path)], ["a", "b"])
        assert Counter(collect_values(result_df, "source_line", "a", "b")) == Counter(
            expected
        )


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(b'a,b\nx\ry,"p\rq"\r\n')
    result_df = csv_reading.read(spark, [str(tmp_path)], ["a", "b"])
    assert collect_values(result_df, "a", "b") == [("x\ry", "p\rq")]
