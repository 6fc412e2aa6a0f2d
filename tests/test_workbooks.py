"""Tests for parsing workbooks and extracting prices from sheets."""

from collections import defaultdict
from datetime import date
from hashlib import sha256
from random import Random

from pricedesk.plans.sheets import archive, workbooks
from pricedesk.sinks.loaded_files import FileIngestionTable
from pricedesk.sources.files import WORKBOOK_FILES
from pricedesk.sources.xlsx import read_workbook
from tests import brute_force
from tests import builders as b
from tests.comparing import assert_rows

FORMATS = (0, 14, r"dd\ mmm\ yyyy", '0.00" dlvd"', "[Red]0.0", "h:mm", "mmm")
CELL_CASES = {
    '<c t="s"><v>0</v></c>': " shared ",
    '<c t="s"><v>1</v></c>': "Benzene",
    '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>_x005F_x0041_</t></r></is></c>': "a\r_x0041_",
    '<c t="str"><f>A1</f><v>result</v></c>': "result",
    "<c><f>1+1</f><v>310.50</v></c>": "310.5",
    "<c><v>3.1E+2</v></c>": "310",
    "<c><v>1E-7</v></c>": "0.0000001",
    "<c><v>0</v></c>": "0",
    '<c t="b"><v>0</v></c>': "False",
    '<c t="e"><v>#N/A</v></c>': None,
    '<c s="1"/>': None,
    '<c t="s"><v>2</v></c>': None,
    '<c s="1"><v>45296.75</v></c>': "2024-01-05",
    '<c s="2"><v>59</v></c>': "1900-02-28",
    '<c s="3"><v>45296</v></c>': "45296",
    '<c s="4"><v>45296</v></c>': "45296",
    '<c s="5"><v>0.5</v></c>': "0.5",
    '<c s="6"><v>61</v></c>': "1900-03-01",
}
SHARED_STRINGS = "<si><t> shared </t></si><si><r><t>Ben</t></r><r><t>zene</t></r><rPh><t>guide</t></rPh></si><si><t/></si>"


def test_parses_all_cell_types(spark, tables):
    rows = [
        b.download(
            1,
            b.xlsx_from_xml(
                f'<row r="3">{"".join(CELL_CASES)}</row><row r="9"><c r="Z9" s="1"/></row>',
                SHARED_STRINGS,
                FORMATS,
            ),
        ),
        b.download(
            2,
            b.xlsx_from_xml(
                '<row r="2"><c r="AB2" s="1"><v>43834</v></c></row>', from_1904=True
            ),
        ),
        b.download(3, b.xlsx_from_grid(b.SHEET), status=404),
        b.download(4, b.xlsx_from_xml("")),
    ]
    expected = [
        (1, 2, column, text, 3, len(CELL_CASES))
        for column, text in enumerate(CELL_CASES.values())
        if text
    ]
    assert_rows(
        workbooks.scan_workbook_cells(spark, tables(workbooks=rows * 2)),
        [*expected, (2, 1, 27, "2024-01-05", 2, 28)],
    )


def test_read_workbook_does_not_raise_on_corrupt_files():
    # Deliberately corrupted copies of a synthetic workbook.
    content = b.xlsx_from_grid(b.SHEET)
    rng = Random(1)
    for length in range(0, len(content), 7):
        assert read_workbook(content[:length]).problem
    for _ in range(500):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        workbook = read_workbook(bytes(corrupted))
        assert workbook.problem or workbook == read_workbook(content)


def test_scan_workbook_cells(spark, data_dir):
    expected = set()
    for row in b.load_rows(data_dir, "workbooks"):
        cells = (
            brute_force.workbook_cells(row["content"]) if row["status"] == 200 else {}
        )
        dimensions = [max(indexes) + 1 for indexes in zip(*cells)]
        expected |= {
            (row["download_id"], *position, text, *dimensions)
            for position, text in cells.items()
        }
    assert_rows(workbooks.scan_workbook_cells(spark, data_dir), expected)


def test_weekly_spot_history(spark, data_dir):
    versions_by_key = defaultdict(list)
    for row in sorted(
        b.load_rows(data_dir, "workbooks"),
        key=lambda row: (row["fetched_at"], row["download_id"]),
    ):
        for label, low, high in brute_force.extract_spot_rows(row):
            if (week := brute_force.parse_date(label or "")) and None not in (
                low,
                high,
            ):
                versions_by_key[row["feed_id"], week].append(
                    (low, high, (low + high) / 2, row["download_id"])
                )
    expected = [
        (*key, *versions[-1], len({version[:2] for version in versions}))
        for key, versions in versions_by_key.items()
    ]
    assert_rows(workbooks.weekly_spot_history(spark, data_dir), expected)


def test_last_observation_does_not_fall_back_to_earlier_rows(spark, tables):
    title_row, market_row, type_row, *weekly_rows = b.SHEET
    all_nulls = (None, None, None)
    cases = [
        (b.SHEET, (4, 313.0, "20240104")),
        ([*b.SHEET, ["Source: the desk"], ["", None]], (5, None, "Source: th")),
        ([*b.SHEET, [date(2024, 1, 11), 1, 1, 310, "1,316"]], (5, None, "20240111")),
        ([*b.SHEET, [None, 1, 1, 0, 0]], (5, 0.0, None)),
        ([market_row, *weekly_rows, ["Basis", *type_row[1:]]], (3, None, "Basis")),
        ([row[:4] for row in b.SHEET], all_nulls),
        ([title_row, market_row, [None, *type_row[1:]], *weekly_rows], all_nulls),
        (
            [title_row, [text.upper() for text in market_row], type_row, *weekly_rows],
            all_nulls,
        ),
        ([[]] * 20 + b.SHEET, all_nulls),
        ([], all_nulls),
    ]
    data_dir = tables(
        archived_sheets=[
            {"sheet_id": n, "feed_id": 1, "run_date": b.FRIDAY}
            for n in range(len(cases))
        ],
        sheet_cells=[
            cell for n, (grid, _) in enumerate(cases) for cell in b.sheet_cells(n, grid)
        ],
    )
    result = archive.last_observation(spark, data_dir).select(
        "sheet_id", "row_idx", "value", "actual_date"
    )
    assert_rows(result, [(n, *expected) for n, (_, expected) in enumerate(cases)])


def test_scan_workbook_files_quarantines_invalid_files(spark, tmp_path, out_dir):
    valid_xlsx = b.xlsx_from_grid(b.SHEET)
    contents = {
        1: valid_xlsx,
        2**40: valid_xlsx,
        -3: valid_xlsx[:-25],
        4: b"<html>Sign in</html>",
    }
    partition_dir = tmp_path / "down loads" / "run_date=2024-01-05"
    partition_dir.mkdir(parents=True)
    for download_id, content in contents.items():
        (partition_dir / f"{download_id}.xlsx").write_bytes(content)

    expected_by_validity = {True: (True, 2, "Prices"), False: (False, None, None)}
    assert_rows(
        workbooks.scan_workbook_files(spark, str(partition_dir.parent), out_dir),
        [
            (
                n,
                b.FRIDAY,
                len(data),
                sha256(data).hexdigest(),
                *expected_by_validity[data == valid_xlsx],
            )
            for n, data in contents.items()
        ],
    )
    table = FileIngestionTable(spark, out_dir, "loaded_workbooks", WORKBOOK_FILES)
    assert_rows(
        table.rows().select("download_id", "content"),
        [(1, valid_xlsx), (2**40, valid_xlsx)],
    )
    assert_rows(
        table.quarantine().filter("problem like 'BadZipFile%'").select("download_id"),
        [(-3,), (4,)],
    )
