import csv
import io
import random
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from matledger.functions import cells, csv_text, periods, views


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_parse_log_date_accepts_only_complete_valid_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "1/2/2023": date(2023, 1, 2),
        "01/02/2023": date(2023, 1, 2),
        "12/31/2000": date(2000, 12, 31),
    }
    invalid = [
        "",
        " 2023-01-02",
        "2023-01-02\n",
        "2023-01-02 18:30",
        "2023-1-2",
        "2023-01",
        "1/2/23",
    ]
    invalid += [
        "2023-02-29",
        "13/1/2023",
        "0/1/2023",
        "0000-01-01",
        "２０２３-01-02",
        "44927",
        None,
    ]
    assert apply(spark, cells.parse_log_date, valid) == list(valid.values())
    assert apply(spark, cells.parse_log_date, invalid) == [None] * len(invalid)


def test_parse_log_date_supports_custom_formats(spark):
    dotted_format = {r"\A(\d\d?)\.(\d\d?)\.(\d{4})\z": "$3-$2-$1"}
    parsed = apply(
        spark,
        lambda cell: cells.parse_log_date(cell, dotted_format),
        ["1.2.2023", "1/2/2023"],
    )
    assert parsed == [date(2023, 2, 1), None]


def test_blank_to_null_preserves_whitespace(spark):
    assert apply(spark, cells.blank_to_null, ["", " ", None, "a"]) == [
        None,
        " ",
        None,
        "a",
    ]


def test_clean_header_keeps_letters_digits_and_underscores(spark):
    headers = {
        "Move #1": "move1",
        "\ufeffDATE": "date",
        "Año": "año",
        "move_1": "move_1",
        "#": "",
    }
    assert apply(spark, cells.clean_header, headers) == list(headers.values())


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    fragments = ["a", " ", ",", '"', "\n", "\r\n", "\\", "#", "\t", "é", "🥋"]

    def make_random_csv() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        for _ in range(rng.randrange(6)):
            num_columns = rng.randrange(4)
            writer.writerow(
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(num_columns)
            )
        return buffer.getvalue()

    files = [make_random_csv() for _ in range(300)] + [
        '5" tall,b\nc,d',
        '"' + '""x' * 40_000 + '",end',
    ]

    def parse_csv(text):
        records = F.transform(csv_text.split_csv_records(text), csv_text.csv_cells)
        return F.transform(
            records, lambda record: F.transform(record, csv_text.unquote)
        )

    expected = [
        [row for row in csv.reader(io.StringIO(f, newline="")) if row] for f in files
    ]
    assert apply(spark, parse_csv, files) == expected


def test_period_labels_use_calendar_year_not_week_based_year(spark):
    dates = [date(2021, 1, 1), date(2024, 12, 30)]
    assert apply(spark, periods.year_label, dates) == ["2021", "2024"]
    assert apply(spark, periods.month_label, dates) == ["2021-01", "2024-12"]
    month_starts = apply(
        spark, lambda day: periods.month_start(periods.month_index(day)), dates
    )
    assert month_starts == [date(2021, 1, 1), date(2024, 12, 1)]


def test_timestamps_are_formatted_in_utc_without_fractional_seconds(spark):
    # The second timestamp's wall-clock time falls in a DST gap in the session time zone.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
        datetime(2024, 9, 29, 2, 30, 0, 9, UTC),
    ]
    labels = ["1969-12-31 23:59:59 UTC", "2024-09-29 02:30:00 UTC"]
    assert apply(spark, periods.utc_label, timestamps) == labels
    assert apply(spark, periods.utc_date, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_resolve_view_treats_only_integers_as_years(spark):
    resolved = apply(spark, views.resolve_view, ["2023", "OVERALL", "2023-01"])
    assert resolved == [
        ("year", "2023"),
        ("overall", "overall"),
        ("overall", "2023-01"),
    ]
