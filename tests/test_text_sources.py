"""Parsing of lap-time strings, JSON pages and saved CSV files. The malformed input is synthetic."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stintwise.functions import csv_text
from stintwise.functions.text import (
    parse_integer,
    parse_lap_time,
    parse_number,
    parse_whole_number,
)
from stintwise.options import PACE_ONLY_FEED, TIMING_FEED
from stintwise.plans.features import compute_page_outcomes
from stintwise.sources.json_feed import (
    as_timing_laps,
    validate_lap_pages,
    explode_page_timings,
)
from stintwise.sources.saved_results import validate_saved_files, parse_saved_results
from tests.builders import (
    create_dataframe,
    build_page,
    make_page_body,
    build_saved_file,
    build_timed_laps,
)
from tests.compare import assert_same_rows


def apply_column_function(spark, column_fn, texts) -> list:
    df = spark.range(1).select(
        F.explode(F.lit(list(texts)).cast("array<string>")).alias("text")
    )
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


def test_parse_lap_time(spark):
    valid_cases = {
        "1:27.345": 87.345,
        "1:02:03.500": 3723.5,
        "1:75": 135,
        "-1:30": -30,
        " +1 : .5 ": 60.5,
        "0:-1:2.": -58,
    }
    invalid_inputs = [
        "59.123",
        "1:",
        "a:1.0",
        "1.5:10",
        "1:2:3:4",
        "1:27.3d",
        "1:1e1",
        "1:2,5",
        "1：2",
        "1:inf",
        "",
        None,
    ]
    valid_cases |= {"2147483647:00": 128849018820, "-2147483648:0:0": -7730941132800}
    invalid_inputs += ["2147483648:00", "2147483648:0:0", "0:-2147483649:0"]
    assert apply_column_function(
        spark, parse_lap_time, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_numeric_strings(spark):
    integer_cases = {
        " -7 ": -7,
        "+007": 7,
        "2147483648": None,
        "3.0": None,
        "٣": None,
        "7\n": None,
        "": None,
    }
    assert apply_column_function(spark, parse_integer, integer_cases) == list(
        integer_cases.values()
    )
    number_cases = {
        "9.125e1": 91.25,
        "-.5": -0.5,
        "NaN": None,
        "Infinity": None,
        "27f": None,
        "?": None,
    }
    assert apply_column_function(spark, parse_number, number_cases) == list(
        number_cases.values()
    )
    whole_number_cases = {"30.0": 30, "30": 30, "30.5": None, "x": None}
    assert apply_column_function(
        spark,
        lambda text_col: parse_whole_number(text_col, "bigint"),
        whole_number_cases,
    ) == list(whole_number_cases.values())


def test_page_validation_errors(spark):
    def make_body_with_position(position):
        return make_page_body([{"number": "1", "Timings": [{"position": position}]}])

    def make_body_with_races(*races):
        return json.dumps({"MRData": {"total": "0", "RaceTable": {"Races": races}}})

    expected_errors = {
        None: "no_body",
        "": "not_json",
        "<html></html>": "not_json",
        make_page_body([])[:-1]: "not_json",
        make_page_body([]) + "}": "not_json",
        make_page_body([]) * 2: "not_json",
        make_page_body([]) + ',"x":1': "not_json",
        make_page_body([]) + ',"x":null}': "not_json",
        make_page_body([]).replace('"', "'"): "not_json",
        '{"MRData": {"total": "1"}}': "no_races",
        make_page_body([], total=None): "bad_total",
        make_page_body([{"Timings": []}]): "bad_lap_number",
        make_body_with_position("x"): "bad_position",
        make_body_with_position(" "): "bad_position",
        make_body_with_position(""): None,
        make_body_with_races(): None,
        make_body_with_races({}, {"Laps": [{"number": "never read"}]}): None,
        make_body_with_races({"Laps": []}, "x", 7): None,
        make_body_with_races({"Laps": [{"number": "read"}]}, "x"): "bad_lap_number",
    }
    validated_df = validate_lap_pages(
        create_dataframe(spark, "lap_pages", map(build_page, expected_errors))
    ).orderBy("page_id")
    assert [row.fault for row in validated_df.collect()] == list(
        expected_errors.values()
    )


def test_bad_page_drops_only_its_own_timings_but_fails_features_for_the_whole_race(
    spark,
):
    lap_times = [
        "1:35",
        "1:30",
        "1:30.25",
        "1:30.5",
        "1:30.75",
        "1:31",
        "1:31.25",
        "1:39",
        "none",
    ]
    valid_body = make_page_body(build_timed_laps(alder=lap_times))
    pages_df = create_dataframe(
        spark,
        "lap_pages",
        [
            build_page(valid_body),
            build_page(valid_body, round=2),
            build_page("{", round=2),
        ],
    )

    assert (
        as_timing_laps(explode_page_timings(validate_lap_pages(pages_df))).count() == 18
    )
    assert_same_rows(
        compute_page_outcomes(pages_df).collect(),
        [
            (1, 2021, 1, "alder", 8, 90.875, 90.4375, 90.5, None),
            (1, 2021, 2, None, None, None, None, None, "bad_page"),
        ],
    )


RECORDS_STRATEGY = st.lists(
    st.lists(st.text(',"\r\n\\ aé', max_size=5), min_size=2, max_size=4), max_size=4
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    files=st.lists(RECORDS_STRATEGY, min_size=10, max_size=10),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_text_round_trips_csv_writer_output(spark, files, quoting):
    def serialize_csv(records) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        return buffer.getvalue()

    def parse_csv(text_col):
        raw_records = F.transform(
            csv_text.split_records(text_col), csv_text.split_raw_fields
        )
        return F.transform(
            raw_records, lambda record: F.transform(record, csv_text.unquote)
        )

    assert apply_column_function(spark, parse_csv, map(serialize_csv, files)) == files


def test_saved_file_status(spark):
    expected_statuses = {
        "": "empty",
        "\r\n": "empty",
        "year,round\r\n \r\n": "empty",
        'year,event\n2021,"cut': "unreadable",
        'year,event\n2021,"a ""b""': "unreadable",
        "year,round\n2021,1,": "unreadable",
        'year,event\n2021,12" wheels': "read",
        "\n\nyear,round\n2021": "read",
        "year,error\n"
        + '2021,"'
        + 'a "" b\n' * 50_000
        + '"\n'
        + "2022,\n" * 50_000: "read",
    }
    files_df = create_dataframe(
        spark,
        "feature_files",
        [build_saved_file(TIMING_FEED, content) for content in expected_statuses],
    )
    validated_df = validate_saved_files(files_df).orderBy("file_id").select("status")
    assert [row.status for row in validated_df.collect()] == list(
        expected_statuses.values()
    )


def test_saved_files_align_columns_by_name_and_infer_missing_dataset_column_from_folder(
    spark,
):
    files = [
        build_saved_file(
            TIMING_FEED,
            "\N{BYTE ORDER MARK}year,Driver,valid_laps_n,remark\r\n2020, AAA,30.0,x\r\n",
        ),
        build_saved_file(
            PACE_ONLY_FEED, "valid_laps_n,dataset,Driver,year\n?,,NA,2021\n7"
        ),
    ]
    parsed_df = parse_saved_results(
        create_dataframe(spark, "feature_files", files)
    ).select("year", "dataset", "driver", "valid_laps_n")
    assert_same_rows(
        parsed_df.collect(),
        [
            (2020, TIMING_FEED, " AAA", 30),
            (2021, None, "NA", None),
            (None, None, None, 7),
        ],
    )
