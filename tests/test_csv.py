"""Tests for the CLI and for CSV reads and writes, validated against Python's csv module."""

from __future__ import annotations

import csv
import json
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from ordersynth import cli
from ordersynth.config import ShopConfig
from ordersynth.plans import customers
from ordersynth.queries import deliveries, dimensions, generation, sampling
from ordersynth.schemas import ORDER_COLUMNS
from ordersynth.sources.csv import read_csv, write_csv
from ordersynth.sources.orders import (
    export_orders,
    parse_order_lines,
    read_order_export,
)
from ordersynth.sources.tables import read_current_orders, read_table
from tests.support import to_multiset, session_settings, table_rows, write_tables

# All strings of length 0 to 3 built from characters that are significant to a CSV parser.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in range(4)
    for chars in product('a ",\\\n\r#\0N', repeat=length)
]


def write_file(path: Path, rows, line_end="\r\n") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def read_files(directory: Path) -> list[list[list[str]]]:
    files = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


def test_edge_case_strings_round_trip(spark, tmp_path):
    values = [*EDGE_CASE_STRINGS, None, "null", "007", "\U0001f43e", "long\n" * 20_000]
    df = spark.createDataFrame(
        [(value,) * 3 for value in values], "a string, b string, c string"
    )
    write_csv(df, str(tmp_path))
    assert to_multiset(read_csv(spark, str(tmp_path), line_end="\n")) == to_multiset(df)


def test_headerless_single_column_round_trips(spark, tmp_path):
    names_df = spark.createDataFrame(
        [(value,) for value in EDGE_CASE_STRINGS if value], "name string"
    )
    write_csv(names_df, str(tmp_path), header=False)
    assert to_multiset(
        read_csv(spark, str(tmp_path), names=["name"], line_end="\n")
    ) == to_multiset(names_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_files_with_lf_or_crlf(spark, tmp_path, line_end):
    rows = [("sku", "name"), ("007", 'two\nlines, "quoted"'), ("8", " padded\\")]
    df = read_csv(spark, write_file(tmp_path / "a.csv", rows, line_end))
    assert [tuple(df.columns), *df.collect()] == rows


def test_reads_backslash_escaped_quotes(spark, tmp_path):
    df = spark.createDataFrame([('18" bed, red', 'a\\b "c"')], "a string, b string")
    df.write.csv(str(tmp_path / "default"), header=True)
    assert to_multiset(
        read_csv(spark, str(tmp_path / "default"), escape="\\")
    ) == to_multiset(df)


@pytest.mark.parametrize("multiline", [True, False])
def test_strips_byte_order_mark_from_header(spark, tmp_path, multiline):
    path = write_file(tmp_path / "a.csv", [("\ufeffsku", "name"), ("007", "ball")])
    assert read_csv(spark, path, multiline=multiline).select("sku").collect() == [
        ("007",)
    ]


def test_infers_schema_from_all_files(spark, tmp_path):
    header = ("small", "large", "mixed", "day", "flag", "nothing")
    write_file(tmp_path / "a.csv", [header, (1, 2, 3, "2024-01-31", "true", None)])
    write_file(
        tmp_path / "b.csv", [header, (None, 2**40, 3.5, "2024-02-01", "false", None)]
    )
    types = [dtype for _, dtype in read_csv(spark, str(tmp_path), infer=True).dtypes]
    assert types == ["int", "bigint", "double", "string", "string", "string"]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "a.csv", [("x", "y"), (1, 2)])
    write_file(tmp_path / "b.csv", [("y", "x"), (2, 1)])
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_export_is_sorted_and_overwrites_previous_export(
    spark, awkward, tmp_path, as_if_large
):
    log_df = read_table(spark, awkward, "order_log")
    (tmp_path / "_temporary").mkdir()
    write_file(tmp_path / "part-00099-of-a-stopped-export.csv", [("stale",)])
    for df, single_file in ((log_df, False), (log_df.filter("qty = 2"), True)):
        export_orders(df, str(tmp_path), single_file=single_file)
        files = read_files(tmp_path)
        assert (len(files) == 1) == single_file
        assert {tuple(file[0]) for file in files} == {ORDER_COLUMNS}
        ids = [int(record[0]) for file in files for record in file[1:]]
        assert ids == sorted(row.order_id for row in df.collect())


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = Path(write_file(tmp_path / "notes.csv", [("keep me",)]))
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert unrelated_file.exists()


def test_exported_orders_round_trip_through_line_parser(spark, small, tmp_path):
    orders_df = read_table(spark, small, "order_log").select(*ORDER_COLUMNS)
    orders_df = orders_df.filter(
        "concat_ws('', product_name, customer_name, city) NOT RLIKE '[\\r\\n]'"
    )
    export_orders(orders_df, str(tmp_path))
    parsed_df = parse_order_lines(
        spark.read.text(str(tmp_path)).toDF("raw_line"), fraction_digits=6
    )
    assert to_multiset(
        parsed_df.filter("status <> 'header'").select(*ORDER_COLUMNS)
    ) == to_multiset(orders_df)


def test_reload_overwrites_orders_and_quarantine(spark, small, awkward, tmp_path):
    deliveries.loaded_order_lines(spark, small, str(tmp_path))
    report = deliveries.loaded_order_lines(spark, awkward, str(tmp_path)).collect()
    status_by_line = {row.line_id: row.status for row in report}
    assert set(status_by_line.values()) == {
        "ok",
        "blank",
        "header",
        "bad_shape",
        "bad_value",
    }
    loaded = to_multiset(spark.read.parquet(str(tmp_path / "orders")))
    assert loaded == Counter(row[2:] for row in report if row.status == "ok")
    lines = (
        (*row.values(), status_by_line[row["line_id"]])
        for row in table_rows(awkward, "export_lines")
    )
    quarantined = to_multiset(spark.read.parquet(str(tmp_path / "quarantine")))
    assert quarantined == Counter(line for line in lines if line[-1].startswith("bad"))


def test_subscriptions_are_exported_in_order(
    spark, small, medium, tmp_path, as_if_large
):
    generation.finished_subscriptions(spark, medium, str(tmp_path))
    subscriptions_df = generation.finished_subscriptions(spark, small, str(tmp_path))
    ids = [int(record[0]) for file in read_files(tmp_path) for record in file[1:]]
    assert ids == list(range(subscriptions_df.count()))


@pytest.fixture
def generate(spark, tmp_path):
    """Write five small CSV inputs with fictional names and places and return the CLI arguments."""
    files = {
        "product_scrape": [
            ("brand", "breadcrumb", "sku", "price", "name"),
            ("x", "Cat > Games", "007", "$1,000.00", 'Ball, 2"\nwide'),
        ],
        "us_cities": [("population", "city_ascii"), (12, "Alder")],
        "canada_cities": [
            ("postal", "city_ascii", "population"),
            ("M5V", "Birch", 7.5),
        ],
        "world_cities": [
            ("city_ascii", "country", "population"),
            ("Cedar", "Atlantis", 9),
        ],
        "customer_names": [(f"Name, {i}", "ignored") for i in range(50)],
    }
    paths = {
        name: write_file(tmp_path / f"{name}.csv", rows) for name, rows in files.items()
    }
    input_args = (f"--{name.replace('_', '-')}={path}" for name, path in paths.items())
    return ["generate", *input_args, f"--output={tmp_path / 'orders'}"]


def test_generate_writes_configured_dataset(spark, generate, tmp_path, capsys):
    config_path = tmp_path / "shop.json"
    config_path.write_text(
        json.dumps({"defect_row_share": 0, "seasonal_factors": {"2": 0.5}})
    )
    size_args = "--customers=20 --one-time-orders=400 --start=2030-01-01 --end=2030-03-01".split()
    cli.main([*generate, *size_args, f"--config={config_path}", "--single-file"])

    orders = read_order_export(spark, str(tmp_path / "orders")).collect()
    assert f"wrote {len(orders)} orders" in capsys.readouterr().out
    assert 300 < len(orders) < 550 and len(read_files(tmp_path / "orders")) == 1
    assert [order.order_id for order in orders] == list(range(len(orders)))
    assert len({order.customer_name for order in orders}) == 20
    assert {order[3:5] for order in orders} == {("Alder", "USA"), ("Birch", "Canada")}
    assert {(o.product_id, *o[6:8]) for o in orders} == {
        ("007", 'Ball, 2"\nwide', "toys")
    }
    assert {(order.datetime.month, order.price) for order in orders} == {
        (1, 1000),
        (2, 500),
    }


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--us-cities={}/absent", "PATH_NOT_FOUND"),
        ("--canada-cities={}/us_cities.csv", "lacks the columns postal"),
        ("--output={}", "would replace the input"),
        ("--end=2001-01-01", "start first"),
    ],
)
def test_generate_fails_before_writing(generate, tmp_path, capsys, option, complaint):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*generate, option.format(tmp_path)])
    assert exc_info.value.code == 1 and complaint in capsys.readouterr().err
    assert not (tmp_path / "orders").exists()


def test_run_writes_result_of_listed_job(spark, small, tmp_path, capsys):
    cli.main(["list"])
    assert "delivery_count" in capsys.readouterr().out
    cli.main(
        ["run", "delivery_count", f"--tables={small}", f"--result={tmp_path / 'count'}"]
    )
    count = spark.read.parquet(str(tmp_path / "count")).first().row_count
    assert count == len(table_rows(small, "order_log"))


def test_run_passes_config_only_to_jobs_that_accept_it(spark, small, tmp_path, capsys):
    cli.main(
        [
            "run",
            "repeat_buyers",
            f"--tables={small}",
            "--seed=2",
            f"--result={tmp_path}/r",
        ]
    )
    reseeded = to_multiset(spark.read.parquet(f"{tmp_path}/r"))
    assert reseeded == to_multiset(
        sampling.repeat_buyers(spark, small, ShopConfig(seed=2))
    )
    assert reseeded != to_multiset(sampling.repeat_buyers(spark, small))
    with pytest.raises(SystemExit):
        cli.main(["run", "delivery_count", f"--tables={small}", "--seed=2"])
    assert "takes no config" in capsys.readouterr().err


def test_table_jobs_accept_csv_inputs_and_generated_export(spark, generate, tmp_path):
    cli.main([*generate, f"--output={tmp_path / 'order_log.csv'}"])
    tables_dir = str(tmp_path)
    catalog = dimensions.product_catalog(spark, tables_dir).collect()
    assert catalog == [('Ball, 2"\nwide', "$1,000.00", "007", "toys")]
    locations = dimensions.location_dimension(spark, tables_dir).collect()
    assert locations == [("Alder", 12, "USA"), ("Birch", 7, "Canada")]
    assert to_multiset(read_current_orders(spark, tables_dir)) == to_multiset(
        generation.order_dataset(spark, tables_dir)
    )


def test_large_names_file_is_parsed_once_in_parallel_without_splitting_scrape(
    spark, generate, tmp_path, monkeypatch
):
    def spy_sample_n(df, *args, **kwargs):
        input_files.extend(df.inputFiles())
        return original_sample_n(df, *args, **kwargs)

    input_files = []
    original_sample_n = customers.sample_n
    monkeypatch.setattr(customers, "sample_n", spy_sample_n)
    names_path = write_file(tmp_path / "many.csv", ([f"Name {i}"] for i in range(3000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        cli.main([*generate, f"--customer-names={names_path}", "--customers=50"])
    assert len(input_files) > 3 and all(
        file.endswith(".parquet") for file in input_files
    )
    orders = read_order_export(spark, str(tmp_path / "orders")).collect()
    assert {order.product_name for order in orders} == {'Ball, 2"\nwide'}


def test_load_job_reads_exported_orders(spark, small, tmp_path):
    orders_df = read_current_orders(spark, small).filter(
        "NOT product_name RLIKE '[\\r\\n]'"
    )
    export_orders(orders_df, str(tmp_path / "export"))
    raw_lines = (
        row.value for row in spark.read.text(str(tmp_path / "export")).collect()
    )
    line_rows = [
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(raw_lines)
    ]
    tables_dir = write_tables(tmp_path / "tables", {"export_lines": line_rows})
    options = (
        f"--tables={tables_dir}",
        f"--output={tmp_path / 'load'}",
        "--fraction-digits=6",
    )
    cli.main(["run", "loaded_order_lines", *options])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "load" / "orders"))
    ) == to_multiset(orders_df)
