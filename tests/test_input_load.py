"""Loading the five raw inputs from CSV files. Their places and people are made up for the tests."""

from __future__ import annotations

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from ordersynth import cli
from ordersynth.plans.input_load import compute_control_totals, load_inputs
from ordersynth.sources.editions import SnapshotStore
from ordersynth.sources.inputs import InputPaths
from tests.support import to_multiset, session_settings

INPUT_CONTENTS = InputPaths(
    product_scrape='sku,name,price,breadcrumb,note.1\n007,"Ball, 2""\r\nwide",$1,"",\n',
    us_cities='population,city_ascii,lat\n9007199254740993,"A \\"B\\"",Inf\n"", Birch,1.5\n',
    canada_cities="city_ascii,population,postal\nCèdre,2.5,L4M\nCèdre,2.5,L4M\n",
    world_cities="city_ascii,population,country\r\nElm,12.0,Mexico\r\n",
    customer_names='\nAnn\n""\n  \n#1\nnull\n"Lee, ""J"" \\"\n🙂\nAnn\n',
)
CSV_OPTIONS = {
    "us_cities": {"escape": "\\"},
    "customer_names": {"keep_blank_lines": True},
}


@pytest.fixture
def paths(tmp_path):
    for name, content in INPUT_CONTENTS._asdict().items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    return InputPaths(*(str(tmp_path / f"{name}.csv") for name in InputPaths._fields))


def test_loads_inputs_losslessly_with_per_input_csv_options(spark, paths, tmp_path):
    tables = load_inputs(spark, paths, f"{tmp_path}/out", CSV_OPTIONS)
    expected_names = [None, "Ann", "", "  ", "#1", "null", 'Lee, "J" \\', "🙂", "Ann"]
    assert {name: to_multiset(df) for name, df in tables.items()} == {
        "product_scrape": {("007", 'Ball, 2"\r\nwide', "$1", "", None): 1},
        "us_cities": {(2**53 + 1, 'A "B"', math.inf): 1, (None, " Birch", 1.5): 1},
        "canada_cities": {("Cèdre", 2.5, "L4M"): 2},
        "world_cities": {("Elm", 12, "Mexico"): 1},
        "customer_names": Counter(zip(expected_names)),
    }
    assert to_multiset(compute_control_totals(tables)).keys() > {
        ("product_scrape", "name", 1, 0, 1, 14, None),
        ("product_scrape", "note.1", 1, 1, 0, 0, None),
        ("us_cities", "lat", 2, 0, None, None, 1.5),
        ("canada_cities", "population", 2, 0, None, None, 5.0),
        ("customer_names", "customer_name", 9, 1, 0, 25, None),
    }


def test_large_input_file_is_split_across_tasks(spark, paths, tmp_path):
    Path(paths.customer_names).write_text("Ann\n\n" * 9000)
    Path(paths.world_cities).write_text(
        "city_ascii,population,country\n" + "Elm,1,Peru\n" * 5000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        tables = load_inputs(spark, paths, f"{tmp_path}/out", CSV_OPTIONS)
    assert to_multiset(tables["customer_names"]) == {("Ann",): 9000, (None,): 9000}
    assert to_multiset(tables["world_cities"]) == {("Elm", 1, "Peru"): 5000}
    assert all(
        len(tables[name].inputFiles()) > 3
        for name in ("customer_names", "world_cities")
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "PATH_NOT_FOUND"),
        ("city_ascii,population\nElm,1\n", "lacks the columns country"),
        (
            "city_ascii,population,country\nElm,many,Peru\n",
            "population of world_cities .* many",
        ),
    ],
)
def test_invalid_input_fails_and_preserves_previous_snapshot(
    spark, paths, tmp_path, content, complaint
):
    output_dir = f"{tmp_path}/out"
    invalid_path = tmp_path / "bad.csv"
    load_inputs(spark, paths, output_dir, CSV_OPTIONS)
    if content:
        invalid_path.write_text(content)
    with pytest.raises(Exception, match=complaint):
        load_inputs(
            spark,
            paths._replace(world_cities=str(invalid_path)),
            output_dir,
            CSV_OPTIONS,
        )
    assert SnapshotStore(spark, output_dir).read("world_cities")[0].collect() == [
        ("Elm", 12, "Mexico")
    ]


def test_load_command_replaces_previous_snapshot(spark, paths, tmp_path, capsys):
    (tmp_path / "layouts.json").write_text(json.dumps(CSV_OPTIONS))
    input_args = (
        f"--{name.replace('_', '-')}={path}" for name, path in paths._asdict().items()
    )
    command = [
        "load",
        *input_args,
        f"--output={tmp_path}/out",
        f"--layouts={tmp_path}/layouts.json",
    ]
    cli.main(command)
    Path(paths.customer_names).write_text("Bo\n")
    cli.main(command)
    assert "text_length" in capsys.readouterr().out
    assert SnapshotStore(spark, f"{tmp_path}/out").read("customer_names")[
        0
    ].collect() == [("Bo",)]
