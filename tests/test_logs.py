import gzip
from unittest import mock

import pytest
from pyspark.sql import functions as F

from hourlake.jobs.preview import preview_logs
from hourlake.operators.log_scan import (
    find_rejected_lines,
    records,
    select_rejected_lines,
    scan_lines,
)
from hourlake.operators.normalize import preview
from hourlake.schemas import ACTION_FIELDS, LOG_LINES_SCHEMA
from hourlake.session import using_settings
from hourlake.sources.logs import (
    list_logs,
    add_line_numbers,
    read_logs,
    read_numbered_logs,
)
from hourlake.sources.lookups import read_cities, read_products
from tests.support.compare import row_multiset, sorted_column_values
from tests.support.rows import make_df, make_log_line, write_log

LEADING_FIELD_CASES = {
    "a\tb": ("a", "b", None),
    "\t": (None, None, None),
    " a \tNA\t\\N": (" a ", None, "\\N"),
    '"a\tb"\t"say ""hi"""\tc': ("a\tb", 'say "hi"', "c"),
    '""\t"null"\t""""': (None, None, '"'),
    'a"b\t "c\td\\': ('a"b', ' "c', "d\\"),
    "a" + "\t" * 12: ("a", None, None),
}
# These malformed lines are synthetic test data.
REJECTED_LINES = {
    "": "blank",
    "   ": "blank",
    '"open\tb': "broken_quoting",
    '"a"b\tc': "broken_quoting",
    'a\t"': "broken_quoting",
    'a\t"b""': "broken_quoting",
    "a" + "\t" * 13: "too_many_fields",
}


def make_log_lines_df(spark, lines, file_name="f"):
    numbered_lines = enumerate(lines, start=1)
    rows = (
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    )
    return make_df(spark, LOG_LINES_SCHEMA, rows)


def test_fields_are_unquoted_and_never_trimmed(spark):
    records_df = records(
        scan_lines(make_log_lines_df(spark, LEADING_FIELD_CASES))
    ).orderBy("line_no")
    assert records_df.select(*ACTION_FIELDS[:3]).collect() == list(
        LEADING_FIELD_CASES.values()
    )


def test_skips_blank_lines_and_rejects_malformed_lines_with_raw_text(spark):
    scanned_df = scan_lines(make_log_lines_df(spark, REJECTED_LINES))

    assert dict(scanned_df.select("line", "outcome").collect()) == REJECTED_LINES
    assert sorted_column_values(select_rejected_lines(scanned_df), "line_no") == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert row_multiset(
        find_rejected_lines(make_log_lines_df(spark, REJECTED_LINES))
    ) == row_multiset(select_rejected_lines(scanned_df))
    assert records(scanned_df).isEmpty()


def test_long_quoted_field_is_not_truncated(spark):
    scanned_df = scan_lines(make_log_lines_df(spark, ['"' + 'x""\t' * 100_000 + '"']))
    assert scanned_df.first().date == 'x"\t' * 100_000


def test_preview_limit_counts_records_not_lines(spark):
    long_file_df = make_log_lines_df(
        spark, ["", '"open', *(make_log_line(user_id=n) for n in (5, 5, 6, 7))], "long"
    )
    preview_df = preview(
        long_file_df.union(
            make_log_lines_df(spark, [make_log_line(user_id="x")], "short")
        ),
        3,
    )

    assert sorted(
        row_multiset(preview_df, "file_name", "line_no", "record_no", "user_id")
    ) == [
        ("long", 3, 1, 5),
        ("long", 4, 2, 5),
        ("long", 5, 3, 6),
        ("short", 1, 1, -1),
    ]


def test_preview_parses_past_file_head_only_when_it_has_too_few_records(spark):
    dense_lines = [make_log_line()] * 50
    sparse_lines = [make_log_line(), *[""] * 40, make_log_line(), make_log_line()]
    lines_df = (
        make_log_lines_df(spark, dense_lines, "good")
        .union(make_log_lines_df(spark, sparse_lines, "poor"))
        .repartition(2)
    )
    should_skip = (F.col("file_name") == "good") & (F.col("line_no") > 30)
    guarded_line = F.when(should_skip, F.raise_error("read too far")).otherwise(
        F.col("line")
    )

    preview_df = preview(lines_df.withColumn("line", guarded_line), 2)

    expected = [("good", 1), ("good", 2), ("poor", 1), ("poor", 42)]
    assert sorted(row_multiset(preview_df, "file_name", "line_no")) == expected


def test_files_with_same_name_are_previewed_separately(spark, logs):
    leading_lines_by_host = {"east": [], "north": [""] * 40, "west": [""]}
    for host, leading_lines in leading_lines_by_host.items():
        (logs / host).mkdir()
        write_log(
            logs / host / "access.txt",
            *leading_lines,
            *[make_log_line(session_id=host)] * 30,
        )

    with mock.patch(
        "hourlake.jobs.preview.read_numbered_logs", wraps=read_numbered_logs
    ) as full_read_spy:
        (preview_df,) = preview_logs(spark, f"{logs}/*/access.txt", 2)

    expected = [
        (host, len(leading_lines) + n)
        for host, leading_lines in leading_lines_by_host.items()
        for n in (1, 2)
    ]
    assert (
        sorted(row_multiset(preview_df, "session_id", "line_no").elements()) == expected
    )
    full_read_spy.assert_called_once_with(spark, [(logs / "north/access.txt").as_uri()])


def test_line_numbers_continue_across_file_splits(spark, logs):
    write_log(logs / "a.txt", *map(str, range(1, 2001)))
    (logs / "b.txt.gz").write_bytes(gzip.compress(b"1\r\n2\r\n3"))

    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_logs(spark, str(logs))
        assert lines_df.rdd.getNumPartitions() > 5
        numbered_rows = add_line_numbers(lines_df).collect()
        assert sorted(read_numbered_logs(spark, str(logs)).collect()) == sorted(
            numbered_rows
        )

    assert len(numbered_rows) == 2003
    assert all(row.line == str(row.line_no) for row in numbered_rows)


def test_reads_file_names_with_special_characters(spark, logs):
    names = ["100%+[a]*.txt", "a b.txt", "a+b.txt"]
    for name in names:
        write_log(logs / name, "x")

    assert (
        sorted_column_values(
            read_logs(spark, [*list_logs(spark, str(logs))]), "file_name"
        )
        == names
    )


def test_lookup_files_are_read_with_their_own_delimiters(spark, tmp_path):
    write_log(tmp_path / "cities", "1 Åby north")
    write_log(tmp_path / "products", "7\tgreen tea\town")

    assert read_cities(spark, str(tmp_path / "cities")).collect() == [
        (1, "Åby", "north")
    ]
    assert read_products(spark, str(tmp_path / "products")).collect() == [
        (7, "green tea", "own")
    ]


def test_malformed_lookup_record_raises(spark, tmp_path):
    write_log(tmp_path / "cities", "one Åby north")

    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_cities(spark, str(tmp_path / "cities")).collect()
