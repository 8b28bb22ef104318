"""XLSX workbooks. A workbook is a ZIP of XML files, so Spark renders the XML and the file sinks write and zip it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrace.functions.base import rewrite_matches
from reeltrace.operators.rows import union_by_name
from reeltrace.sinks.files import require_written, write_text_files, write_zips
from reeltrace.sinks.series import split_into_files
from reeltrace.sources.zips import unpack_archives
from reeltrace.storage.filesystem import Folder
from reeltrace.storage.scratch import materialize, scratch_folder

# Well below the million-row sheet limit, to keep workbooks quick to open and cap the rows written per task.
WORKBOOK_ROWS = 100_000

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_PATH = "xl/worksheets/sheet1.xml"
_CELL_TEMPLATE = '<c t="inlineStr"><is><t xml:space="preserve">%s</t></is></c>'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships/%s" Target="%s"/></Relationships>'
)
_MEDIA_TYPE = "application/vnd.openxmlformats-%s+xml"

# Line breaks are escaped too, so each sheet row is a single line of XML.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}

# XML forbids control characters, so sheets escape them as "_x0001_". Underscores that resemble an escape need it too.
_NEEDS_ESCAPE_PATTERN = (
    r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x\p{XDigit}{4})"
)
_ESCAPE_SEQUENCE_PATTERN = r"_x\p{XDigit}{4}_"

# The package parts that Office Open XML (ECMA-376) requires for a single-sheet workbook.
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE % "package.relationships"}"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_MEDIA_TYPE % "officedocument.spreadsheetml.sheet.main"}"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE % "officedocument.spreadsheetml.worksheet"}"/>'
        "</Types>"
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE % ("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE
    % ("worksheet", _SHEET_PATH.removeprefix("xl/")),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main" xmlns:r="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}


def write_workbooks(
    rows: DataFrame,
    number: str,
    headers: dict[str, str],
    folder: str,
    stem: str,
    workbook_rows: int = WORKBOOK_ROWS,
) -> DataFrame:
    """Write the string columns in ``headers`` to ``STEM-00000001.xlsx`` and so on, overwriting the previous export.

    ``rows`` must be materialized, with the ``number`` column consecutive from 1. Each workbook has one sheet with a
    header row, and every cell is text. Returns each ``workbook`` with its ``zip_uri``.
    """
    spark = rows.sparkSession
    target = Folder(spark, folder)
    staging_folder = scratch_folder(spark, "workbooks")
    series = split_into_files(rows, number, workbook_rows, target, f"{stem}-%08d.xlsx")

    header = _format_row_xml(F.lit(1), F.lit(list(headers.values())))
    static_chunks = [
        *[(part, 0, text) for part, text in _FIXED_PARTS.items()],
        (
            _SHEET_PATH,
            -1,
            f'<worksheet xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>',
        ),
        (_SHEET_PATH, workbook_rows + 1, "</sheetData></worksheet>"),
    ]
    sections = (
        series.files.select(
            "file_name",
            F.inline(
                F.array(*[F.struct(*map(F.lit, chunk)) for chunk in static_chunks])
            ),
        ),
        series.files.select("file_name", F.lit(_SHEET_PATH), F.lit(0), header),
        series.rows.select(
            "file_name",
            F.lit(_SHEET_PATH),
            "file_row",
            _format_row_xml(F.col("file_row") + 1, F.array(*headers)),
        ),
    )
    chunks = union_by_name(
        section.toDF("workbook", "part", "position", "text") for section in sections
    )
    chunks = chunks.selectExpr(
        "concat(workbook, '/', part) AS path", "position", "text"
    )
    require_written(write_text_files(chunks, staging_folder, part_pieces=None))

    zip_cols = {
        "source_uri": F.concat(F.lit(f"{staging_folder}/"), "workbook"),
        "zip_uri": F.concat(F.lit(f"{target.task_uri}/"), "workbook"),
        "entries": F.lit([*_FIXED_PARTS, _SHEET_PATH]),
    }
    return require_written(
        write_zips(series.files.toDF("workbook").withColumns(zip_cols))
    ).select("workbook", "zip_uri")


def read_workbooks(workbooks: DataFrame, columns: list[str], number: str) -> DataFrame:
    """Read the output of ``write_workbooks``, returning a 1-based row ``number``, the ``columns`` and ``workbook``.

    Empty strings are read as null.
    """
    sheets = unpack_archives(workbooks).where(F.col("entry_name") == _SHEET_PATH)
    lines = sheets.select(
        "workbook",
        F.explode(F.split(F.col("file_bytes").cast("string"), "\n")).alias("line"),
    )
    cell_texts = F.regexp_extract_all("line", F.lit("<c/>|<t [^>]*>([^<]*)</t>"), 1)
    rows = lines.where(F.col("line").startswith("<row ")).select(
        "workbook",
        F.regexp_extract("line", r'r="(\d+)"', 1).cast("long").alias("sheet_row"),
        F.transform(
            cell_texts, lambda text: F.when(text != "", _unescape_xml(text))
        ).alias("cells"),
    )
    rows = materialize(rows)
    # This unpartitioned window processes only one row per workbook.
    rows_before = F.sum("count").over(Window.orderBy("workbook")) - F.col("count")
    offsets = (
        rows.groupBy("workbook")
        .count()
        .select("workbook", rows_before.alias("rows_before"))
    )
    cell_exprs = [f"cells[{index}] AS {name}" for index, name in enumerate(columns)]
    return rows.join(offsets, "workbook").selectExpr(
        f"rows_before + sheet_row - 1 AS {number}", *cell_exprs, "workbook"
    )


def _format_row_xml(number: Column, values: Column) -> Column:
    prefix, suffix = map(F.lit, _CELL_TEMPLATE.split("%s"))
    cells = F.array_join(
        F.transform(values, lambda value: F.concat(prefix, _escape_xml(value), suffix)),
        "",
        "<c/>",
    )
    return F.concat(
        F.lit('<row r="'), number.cast("string"), F.lit('">'), cells, F.lit("</row>\n")
    )


def _escape_xml(text: Column) -> Column:
    text = rewrite_matches(
        text,
        _NEEDS_ESCAPE_PATTERN,
        lambda match: F.format_string("_x%04X_", F.ascii(match)),
    )
    for character, entity in _XML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _unescape_xml(text: Column) -> Column:
    text = rewrite_matches(
        text,
        _ESCAPE_SEQUENCE_PATTERN,
        lambda match: F.decode(F.unhex(F.substring(match, 3, 4)), "UTF-16BE"),
    )
    for character, entity in reversed(_XML_ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
