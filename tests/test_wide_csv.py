"""Tests for wide-format CSV import and export. The malformed lines are synthetic test data."""

import csv
from pathlib import Path

import pytest

from tests.support import NAN, day, price_rows, collect_sorted, write_tables
from tickerloom.plans import csv_files
from tickerloom.sources import wide_csv
from tickerloom.sources.store import (
    OutputDirectory,
    VersionedDirectory,
    resolve_current_path,
)


def test_import_uses_per_file_headers_and_quarantines_malformed_lines(spark, tmp_path):
    folder = tmp_path / "files"
    (folder / "desk 1").mkdir(parents=True)
    (folder / "desk 1" / "a.csv").write_bytes(
        b"Date,X.A,Y,X.A\r\n2024-01-01,1,#N/A,2e1\r\n"
    )
    lines = [
        "Date,Z",
        "2024-01-02,1",
        "",
        "2024-02-30,2",
        "2024-01-02",
        "2024-01-03,3,4",
    ]
    (folder / "b.csv").write_text("\n".join(lines))
    (folder / "empty.csv").touch()
    output = OutputDirectory(spark, str(tmp_path / "out"))

    cells = csv_files.import_csv_folder(spark, str(folder), output.path).drop(
        "file_path"
    )
    assert collect_sorted(cells) == [
        ("X.A", day(1), 20),
        ("Y", day(1), None),
        ("Z", day(2), None),
    ]
    quarantined = collect_sorted(output.table("line_quarantine").read())
    assert [(Path(path).name, *rest) for path, *rest in quarantined] == [
        ("b.csv", 2, "", "blank"),
        ("b.csv", 3, "2024-02-30,2", "invalid_date"),
        ("b.csv", 5, "2024-01-03,3,4", "surplus_cells"),
    ]


def read_exported_files(spark, output_dir) -> dict[str, str]:
    (folder,) = map(Path, VersionedDirectory(spark, f"{output_dir}/sector_csv").folders)
    files = list(folder.rglob("*.csv"))
    csv_by_partition = {
        file.relative_to(folder).parts[0]: file.read_text() for file in files
    }
    assert len(csv_by_partition) == len(files)
    return csv_by_partition


def test_export_writes_one_file_per_sector_and_overwrites_previous_export(
    spark, tmp_path
):
    prices = price_rows(**{"b": [0.1 + 0.2, NAN], "C.A": [..., 1e-7], "NONE": [None]})
    listings = [("b", None, "Food"), ("C.A", None, "Food")]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "first", price_history=prices, listings=listings)
    csv_files.write_price_csv(spark, data_dir, output_dir)
    assert read_exported_files(spark, output_dir) == {
        "sector=Food": "Date,C.A,b\n2024-01-01,,0.30000000000000004\n2024-01-02,1.0E-7,\n",
        "sector=unknown": "Date,NONE\n2024-01-01,\n2024-01-02,\n",
    }

    data_dir = write_tables(
        tmp_path / "second", price_history=price_rows(b=[2]), listings=listings
    )
    csv_files.write_price_csv(spark, data_dir, output_dir)
    assert read_exported_files(spark, output_dir) == {
        "sector=Food": "Date,b\n2024-01-01,2.0\n"
    }
    imported = csv_files.import_csv_folder(spark, f"{output_dir}/sector_csv")
    assert collect_sorted(imported.drop("file_path")) == [("b", day(1), 2)]


def test_export_preserves_tickers_and_quotes_only_when_required(spark, tmp_path):
    names = sorted(
        ["A%B", "A,B", 'say "x"', "two\n2024-01-01,1\nlines", "\r", " pad\t", ""]
    )
    data_dir = write_tables(
        tmp_path / "in", price_history=[(name, day(1), 1) for name in names]
    )
    result = csv_files.write_price_csv(spark, data_dir, str(tmp_path))
    assert collect_sorted(result, "column_no", "ticker") == list(enumerate(names, 1))
    (path,) = Path(resolve_current_path(spark, f"{tmp_path}/sector_csv")).rglob("*.csv")
    with path.open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["Date", *names],
            ["2024-01-01", *["1.0"] * len(names)],
        ]


@pytest.mark.parametrize(("n_tickers", "n_dates"), [(1_300, 6_500), (17_000, 3)])
def test_large_sector_is_exported_as_single_file(spark, tmp_path, n_tickers, n_dates):
    prices = spark.range(n_tickers * n_dates).selectExpr(
        f"string(100000 + id div {n_dates}) AS ticker",
        f"date_from_unix_date(int(id % {n_dates})) AS trade_date",
        "double(id) AS close_price",
    )
    sectors = prices.selectExpr("ticker", "'All' AS sector").distinct()
    wide_csv.write_sector_files(prices, sectors, str(tmp_path / "export"))
    assert [path.name for path in tmp_path.glob("export/*/[!.]*")] == ["prices.csv"]
    is_aligned = f"""close_price = (column_no - 1) * {n_dates} + line_no - 1
        AND int(ticker) = 99999 + column_no AND unix_date(trade_date) = line_no - 1"""
    cells = wide_csv.read_sector_files(spark, str(tmp_path / "export"))
    assert set(cells.selectExpr("count(*)", f"count_if({is_aligned})").first()) == {
        prices.count()
    }
