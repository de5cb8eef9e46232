"""Render each county's report as an XLSX workbook, with flagged cells in their rule's colour.

Spark builds the XML by aggregating cells into rows, rows into sheets and sheets into a workbook.
The Python UDF only zips the resulting parts.
"""

import io
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.functions.arrays import make_struct
from covershift.functions.labels import (
    MARGINS,
    TOTAL_ACRES,
    TOTALS_SHEET,
    is_matrix_sheet,
)
from covershift.operators.legend import Legend
from covershift.settings import WORKBOOK_NAME, normalize_hex_color
from covershift.sources.exports import to_safe_file_name

# Acres use one decimal place and ratios are percentages. Negatives use parentheses; 0 is a dash.
_ACRES_FORMAT = "#,##0.0_);(#,##0.0);&quot;-&quot;_)"
_RATIO_FORMAT = "0.00%_);(0.00%);&quot;-&quot;_)"
# Cell style indices. The acres and ratio styles each have a bold variant at the next index.
_ACRES, _RATIO, _TITLE, _FIRST_COLOUR = 1, 3, 5, 6

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'
_RELATIONSHIP_TYPE_URI = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_RELATIONSHIPS_TEMPLATE = f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">%s</Relationships>'
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Package parts that list the sheets, as (part template, per-sheet entry template).
# In entry templates, 1$ is the sheet number and 2$ is the sheet name.
_INDEX_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>%s</Types>',
        f'<Override PartName="/xl/sheet%1$d.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>',
    ),
    "xl/workbook.xml": (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPE_URI}"><sheets>%s</sheets></workbook>',
        '<sheet name="%2$s" sheetId="%1$d" r:id="s%1$d"/>',
    ),
    "xl/_rels/workbook.xml.rels": (
        _RELATIONSHIPS_TEMPLATE
        % f'<Relationship Id="styles" Type="{_RELATIONSHIP_TYPE_URI}/styles" Target="styles.xml"/>%s',
        f'<Relationship Id="s%1$d" Type="{_RELATIONSHIP_TYPE_URI}/worksheet" Target="sheet%1$d.xml"/>',
    ),
}
_ROOT_RELATIONSHIP = f'<Relationship Id="w" Type="{_RELATIONSHIP_TYPE_URI}/officeDocument" Target="xl/workbook.xml"/>'
_WORKSHEET_TEMPLATE = (
    f'<worksheet {_MAIN_XMLNS}><cols><col min="1" max="1" width="%d" customWidth="1"/>'
    '<col min="2" max="%d" width="%d" customWidth="1"/></cols>'
    "<sheetData><row>%s</row>%s</sheetData></worksheet>"
)


def _build_styles_xml(colours: Sequence[str]) -> str:
    def build_style(number_format: int, bold: int, fill: int = 0) -> str:
        return (
            f'<xf numFmtId="{number_format}" fontId="{bold}" fillId="{fill}" borderId="1" '
            'applyNumberFormat="1" applyFont="1" applyFill="1" applyBorder="1"/>'
        )

    acres_fmt_id, ratio_fmt_id = 164, 165
    styles = [
        build_style(fmt_id, bold)
        for fmt_id in (acres_fmt_id, ratio_fmt_id)
        for bold in (0, 1)
    ] + [build_style(0, 1)]
    styles += [
        build_style(acres_fmt_id, 0, fill) for fill in range(2, len(colours) + 2)
    ]
    fills = ['patternType="none">', 'patternType="gray125">']
    fills += [
        f'patternType="solid"><fgColor rgb="FF{normalize_hex_color(colour)}"/>'
        for colour in colours
    ]
    borders = "".join(
        f'<{side} style="thin"/>' for side in ("left", "right", "top", "bottom")
    )
    font = '<sz val="11"/><name val="Calibri"/>'
    return (
        f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="{acres_fmt_id}" formatCode="{_ACRES_FORMAT}"/>'
        f'<numFmt numFmtId="{ratio_fmt_id}" formatCode="{_RATIO_FORMAT}"/></numFmts>'
        f"<fonts><font>{font}</font><font><b/>{font}</font></fonts>"
        f"<fills>{''.join(f'<fill><patternFill {fill}</patternFill></fill>' for fill in fills)}"
        f"</fills><borders><border/><border>{borders}</border></borders>"
        f"<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>{''.join(styles)}</cellXfs></styleSheet>"
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _concat_xml(*fragments: Column | str) -> Column:
    return F.concat(*[F.lit(fragment).cast("string") for fragment in fragments])


def _build_header_cell(text: Column) -> Column:
    opening_tags = f'<c t="inlineStr" s="{_TITLE}"><is><t xml:space="preserve">'
    return _concat_xml(opening_tags, _escape_xml(text), "</t></is></c>")


def _with_sort_key(label_col: str, legend: Legend, **fields: Column) -> Column:
    """Wrap ``fields`` in a struct that sorts by class (name on the totals sheet), margins last."""
    ordered_labels = F.when(
        F.col("sheet") == TOTALS_SHEET, F.lit([TOTAL_ACRES])
    ).otherwise(F.lit([*legend.axis.labels, *MARGINS]))
    position = F.array_position(ordered_labels, F.col(label_col))
    return make_struct(place=position, label=F.col(label_col), **fields)


def _build_sheet_xml(
    report: DataFrame, legend: Legend, colours: Sequence[str]
) -> DataFrame:
    """Build the worksheet ``xml`` for each county and sheet."""
    rules = legend.rules.select(
        legend.axis.label("from_ord").alias("row_label"),
        legend.axis.label("to_ord").alias("col_label"),
        "severity",
        F.array_position(F.lit(list(colours)), F.col("color_hex")).alias("colour"),
    )
    is_ratio = ~is_matrix_sheet() & (F.col("sheet") != TOTALS_SHEET)
    bold_offset = F.col("row_label").isin(*MARGINS, TOTAL_ACRES).cast("int")
    default_style = F.when(is_ratio, _RATIO).otherwise(_ACRES) + bold_offset
    style = F.coalesce(F.col("colour") + (_FIRST_COLOUR - 1), default_style)
    value_xml = F.coalesce(_concat_xml("<v>", F.col("amount"), "</v>"), F.lit(""))
    cell_xml = _concat_xml('<c s="', style, '">', value_xml, "</c>")
    row_xml = _concat_xml(
        "<row>",
        _build_header_cell(F.col("row_label")),
        F.array_join("cells.xml", ""),
        "</row>",
    )
    headers = F.col("lines")[0].titles
    start_year = F.substring_index("sheet", "-", 1)
    corner_label = F.when(F.col("sheet") == TOTALS_SHEET, "Land cover").otherwise(
        start_year
    )

    def get_column_width(labels: Column) -> Column:
        return F.greatest(
            F.array_max(F.transform(labels, lambda label: F.length(label))) + 2,
            F.lit(12),
        )

    sheet_xml = F.format_string(
        _WORKSHEET_TEMPLATE,
        get_column_width(F.col("lines.label")),
        F.size(headers) + 1,
        get_column_width(headers),
        F.array_join(
            F.transform(F.array_prepend(headers, corner_label), _build_header_cell), ""
        ),
        F.array_join("lines.xml", ""),
    )
    return (
        report.repartition("unit_id")
        .join(rules, ["row_label", "col_label", "severity"], "left")
        .withColumn("cell", _with_sort_key("col_label", legend, xml=cell_xml))
        .groupBy("unit_id", "sheet", "row_label")
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
        .withColumn(
            "line",
            _with_sort_key(
                "row_label", legend, xml=row_xml, titles=F.col("cells.label")
            ),
        )
        .groupBy("unit_id", "sheet")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
        .select("unit_id", "sheet", sheet_xml.alias("xml"))
    )


def _zip_workbooks(workbooks: pd.Series) -> pd.Series:
    def zip_parts(parts: dict[str, str]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, xml in parts.items():
                archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
        return buffer.getvalue()

    return workbooks.map(zip_parts)


def build_workbooks(
    report: DataFrame, legend: Legend, name_pattern: str = WORKBOOK_NAME
) -> DataFrame:
    """Build one workbook per county, with its file ``name``, ordered ``sheets`` and ``content``.

    ``report`` is the output of ``report_rows``.
    """
    colours = sorted(
        {rule.color_hex for rule in legend.rules.select("color_hex").collect()}
    )
    sheets = F.col("sheets")
    parts = {
        "_rels/.rels": F.lit(_RELATIONSHIPS_TEMPLATE % _ROOT_RELATIONSHIP),
        "xl/styles.xml": F.lit(_build_styles_xml(colours)),
    }

    def render_sheet_entries(template: str) -> Column:
        entries = F.transform(
            sheets, lambda s, i: F.format_string(template, i + 1, _escape_xml(s.sheet))
        )
        return F.array_join(entries, "")

    for name, (part_template, entry_template) in _INDEX_PARTS.items():
        parts[name] = F.format_string(
            part_template, render_sheet_entries(entry_template)
        )
    sheet_paths = F.transform(
        sheets, lambda _, i: F.format_string("xl/sheet%d.xml", i + 1)
    )
    all_parts = F.map_from_arrays(
        F.concat(F.lit(list(parts)), sheet_paths),
        F.concat(F.array(*parts.values()), sheets.xml),
    )
    sortable_sheet = F.struct((~is_matrix_sheet()).alias("later"), "sheet", "xml")
    return (
        _build_sheet_xml(report, legend, colours)
        .groupBy("unit_id")
        .agg(F.sort_array(F.collect_list(sortable_sheet)).alias("sheets"))
        .select(
            "unit_id",
            F.replace(
                F.lit(name_pattern), F.lit("{county}"), to_safe_file_name("unit_id")
            ).alias("name"),
            F.array_join(sheets.sheet, ",").alias("sheets"),
            F.pandas_udf(_zip_workbooks, "binary")(all_parts).alias("content"),
        )
    )
