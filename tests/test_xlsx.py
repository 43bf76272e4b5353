"""Order exports as they come: real workbooks in several dialects, and files that are none."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyarrow import fs

from orderflow.plans import workbooks
from orderflow.sinks import files
from orderflow.sources.xlsx import first_sheet, plain_number, read_workbooks, workbook_cells
from tests.landed import land, mapping, minute

TYPES = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def book(sheets, shared=(), main="xl/workbook.xml"):
    """A workbook made up for the test: (name, part, rows XML) in workbook order."""
    folder, name = main.rsplit("/", 1)
    listed = "".join(f'<sheet name="{n}" sheetId="{at}" r:id="id{at}"/>' for at, (n, _, _) in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="id{at}" Type="{TYPES}/worksheet" Target="{part}"/>' for at, (_, part, _) in enumerate(sheets, 1))
    if shared:
        links += f'<Relationship Id="idS" Type="{TYPES}/sharedStrings" Target="/{folder}/strings.xml"/>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("_rels/.rels", f'<Relationships><Relationship Id="a" Type="{TYPES}/officeDocument" Target="{main}"/></Relationships>')
        z.writestr(main, f'<workbook xmlns="{MAIN}" xmlns:r="{TYPES}"><sheets>{listed}</sheets></workbook>')
        z.writestr(f"{folder}/_rels/{name}.rels", f"<Relationships>{links}</Relationships>")
        for _, part, rows in reversed(sheets):
            z.writestr(f"{folder}/{part}", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')
        if shared:
            z.writestr(f"{folder}/strings.xml", f'<sst xmlns="{MAIN}">{"".join(f"<si>{x}</si>" for x in shared)}</sst>')
    return out.getvalue()


def inline(row, *texts):
    return f'<row r="{row}">' + "".join(f'<c r="{chr(65 + at)}{row}" t="inlineStr"><is><t>{x}</t></is></c>' for at, x in enumerate(texts)) + "</row>"


def test_cells_count_as_text():
    shared = ["<t>name</t>", "<r><t>two </t></r><r><rPr/><t>runs</t></r><rPh sb='0' eb='1'><t>aid</t></rPh>", "<t xml:space='preserve'> pad </t>"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
            '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>12000.0</v></c><c r="AB3" t="s"><v>2</v></c></row>'
            '<row><c><v>1.2E7</v></c><c t="b"><v>1</v></c><c t="s"/><c t="str"><v>12.0</v></c><c t="inlineStr"><is><t/></is></c></row>')
    name, got = first_sheet(book([("Orders", "worksheets/b.xml", rows), ("Help", "worksheets/a.xml", inline(1, "x"))], shared, "other/wb.xml"))
    assert name == "Orders"
    assert got == [(1, ["name"]), (3, ["two runs", "", "12000", *[""] * 24, " pad "]), (4, ["12000000", "1", "", "12.0"])]


@pytest.mark.parametrize(("stored", "plain"), [("12000.0", "12000"), ("0.10", "0.1"), ("1E3", "1000"), ("-0.0", "0"), ("1.5e-3", "0.0015"), ("100", "100")])
def test_numbers_are_plain(stored, plain):
    assert plain_number(stored) == plain


def test_exports_with_unreadable_files(spark, tmp_path):
    header = inline(1, "주문번호", "수령자명", "SKU", "수량", "상품명", "상품번호")
    good = book([("s", "worksheets/sheet9.xml", header + inline(2, "N1", "Kim", "A1", "2", "tea", "7") + inline(3, " ", "") + inline(4, "N2", "Lee", "B2"))])
    damaged = bytearray(good)
    damaged[good.index(b"sheet9.xml") + 14] ^= 0xFF  # a byte of the packed sheet
    contents = {"a/x.xlsx": good, "b/x.xlsx": good, "cut.xlsx": good[: len(good) // 2], "page.xlsx": b"\n<html>login</html>", "none.xlsx": b"",
                "text.xlsx": b"a,b", "damaged.xlsx": bytes(damaged), "null.xlsx": None, "blank.xlsx": book([("s", "worksheets/sheet1.xml", "")])}
    landed = land(spark, tmp_path / "landed", sku_mappings=mapping(A1="901"),
                  export_files=[{"file_name": name, "modified_at": minute(1), "content": x} for name, x in contents.items()])
    out = str(tmp_path / "out")
    got = workbooks.process_xlsx_exports(spark, landed, out_dir=out).collect()
    assert sorted((r.file_name, r.row_num, r.order_no, r.name, r.quantity, r.memo, r.warehouse_sku) for r in got) == [
        (file, row, *cells) for file in ("a/x.xlsx", "b/x.xlsx") for row, cells in ((2, ("N1", "Kim", "2", None, "901")), (4, ("N2", "Lee", "", None, "B2")))
    ]
    problems = {r.file_name: r.problem for r in spark.read.parquet(f"{out}/unreadable_files").collect()}
    assert set(problems) == set(contents) - {"a/x.xlsx", "b/x.xlsx", "blank.xlsx"}
    assert problems["none.xlsx"] == "empty file" and problems["page.xlsx"].startswith("web page") and problems["cut.xlsx"].startswith("damaged")
    manifest = spark.read.parquet(f"{out}/manifest").collect()
    back = read_workbooks(spark, f"{out}/workbooks").collect()
    assert len(manifest) == len({r.path for r in manifest}) == 2 and len({r.file_name for r in back}) == 2
    assert sum(r.row_num > 1 for r in back) == 4 and not any(r.problem for r in back)
    assert sorted(r.cells[0] for r in spark.read.parquet(f"{out}/product_log").collect()) == ["", "", "tea", "tea"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_landed_exports(spark, request, tmp_path, folder):
    data, out = request.getfixturevalue(folder), str(tmp_path / "out")
    rows = workbooks.process_xlsx_exports(spark, data, out_dir=out)
    names = {r.file_name for r in spark.read.parquet(f"{data}/export_files.parquet").select("file_name").collect()}
    bad = {r.file_name for r in spark.read.parquet(f"{out}/unreadable_files").collect()}
    cells = workbook_cells(spark.read.parquet(f"{data}/export_files.parquet")).where("problem is null and row_num > 1").collect()
    want = {(r.file_name, r.row_num) for r in cells if any(x.strip() for x in r.cells)}
    assert {(r.file_name, r.row_num) for r in rows.collect()} == want and want and bad
    assert {r.file_name for r in cells} | bad == names
    assert all(r.order_no and not r.order_amount.endswith(".0") for r in rows.collect())


def test_files_reach_any_file_system(tmp_path, monkeypatch):
    class Store:
        """An object store, kept in a folder for the test."""

        @staticmethod
        def from_uri(uri):
            assert uri == "store://bucket/out"
            return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "bucket/out"

    with monkeypatch.context() as patch:
        patch.setattr(files, "fs", type("fs", (), {"FileSystem": Store}))
        assert files.save_file("store://bucket/out", "a.xlsx", b"z") == "store://bucket/out/a.xlsx"
    assert [p.name for p in (tmp_path / "bucket/out").iterdir()] == ["a.xlsx"]
    assert files.save_file(f"file:{tmp_path}/a", "주문 1.xlsx", b"x") == f"{tmp_path}/a/주문 1.xlsx"
    files.save_file(f"{tmp_path}/a", "주문 1.xlsx", b"y")
    assert [(p.name, p.read_bytes()) for p in (tmp_path / "a").iterdir()] == [("주문 1.xlsx", b"y")]
