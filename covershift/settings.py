"""Measurement parameters and configuration for reviews that read directories and CSV files."""

import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

SHARED_CODE_MODES = ("mean", "sum")
AREA_MEASURES = ("pixel_area_m2",)
CELL_MEASURES = (*AREA_MEASURES, "shared_codes")
WORKBOOK_NAME = "{county}_change_qa.xlsx"


@dataclass(frozen=True)
class Measures:
    """Area calculation parameters and thresholds for findings.

    Codes that share a class pair are averaged, matching the published matrices, unless
    ``shared_codes`` is ``"sum"``. An unlikely transition is flagged when it reaches ``min_share``
    of its raster's area, and a difference between editions at ``min_ratio`` of the total change.
    """

    pixel_area_m2: float = 1.0
    shared_codes: str = "mean"
    min_share: float = 0.00005
    min_ratio: float = 0.05

    def __post_init__(self):
        if self.shared_codes not in SHARED_CODE_MODES:
            raise ValueError(
                f"shared_codes must be 'mean' or 'sum', not {self.shared_codes!r}"
            )
        if not (self.pixel_area_m2 > 0 and self.min_share >= 0 and self.min_ratio >= 0):
            raise ValueError(
                "A pixel must have an area, and no threshold may be negative"
            )

    def only(self, names: Sequence[str]) -> dict[str, float | str]:
        """Return the named measures, casting numbers to float so 4 and 4.0 serialize the same."""
        values = {name: getattr(self, name) for name in names}
        return {
            name: v if isinstance(v, str) else float(v) for name, v in values.items()
        }


def normalize_hex_color(color: str) -> str:
    """Normalize a color like ``cc0000``, ``#CC0000`` or ``FFCC0000`` to uppercase ``RRGGBB``."""
    match = re.fullmatch(r"#?(?:[0-9A-F]{2})?([0-9A-F]{6})", str(color).strip().upper())
    if not match:
        raise ValueError(f"{color!r} is not a colour like 'CC0000'")
    return match[1]


@dataclass(frozen=True)
class RuleGroup:
    """Transitions, as (from, to) full class names, that share a severity and highlight color."""

    severity: str
    color: str
    transitions: Sequence[Sequence[str]]

    def __post_init__(self):
        object.__setattr__(self, "color", normalize_hex_color(self.color))


# Standard land-cover classes in matrix order, mapped to their abbreviations.
STANDARD_CLASSES = {
    "Water": "WATR",
    "Emergent Wetlands": "EMWT",
    "Tree Canopy": "TREE",
    "Shrubland": "SHRU",
    "Low Vegetation": "LVEG",
    "Barren": "BARR",
    "Impervious Structures": "IMPS",
    "Other Impervious": "IMPO",
    "Impervious Roads": "ROAD",
    "Tree Canopy Over Impervious Structures": "TCIS",
    "Tree Canopy Over Other Impervious": "TCIO",
    "Tree Canopy Over Impervious Roads": "TCIR",
    "Aberdeen Proving Ground": "ABPG",
}

# Invalid (red) and unlikely (yellow) transitions between the standard classes.
STANDARD_RULES = (
    RuleGroup(
        "invalid",
        "FF1300",
        [
            ("Emergent Wetlands", "Low Vegetation"),
            ("Low Vegetation", "Emergent Wetlands"),
        ],
    ),
    RuleGroup(
        "unlikely",
        "EDFF00",
        [
            ("Impervious Roads", "Barren"),
            ("Impervious Roads", "Low Vegetation"),
            ("Impervious Roads", "Emergent Wetlands"),
            ("Impervious Roads", "Shrubland"),
            ("Impervious Roads", "Tree Canopy"),
            ("Impervious Structures", "Barren"),
            ("Impervious Structures", "Low Vegetation"),
            ("Impervious Structures", "Emergent Wetlands"),
            ("Impervious Structures", "Shrubland"),
            ("Impervious Structures", "Tree Canopy"),
            ("Other Impervious", "Barren"),
            ("Other Impervious", "Low Vegetation"),
            ("Other Impervious", "Emergent Wetlands"),
            ("Other Impervious", "Shrubland"),
            ("Other Impervious", "Tree Canopy"),
            ("Low Vegetation", "Water"),
        ],
    ),
)


@dataclass(frozen=True)
class Settings:
    """Review configuration: input and output paths, classes and rules.

    ``editions`` maps each edition to its directory, and ``edition_years`` maps it to its columns
    in the ``years`` sheet. If ``classes`` is empty, the matrices use the full class names from the
    lookup. In ``workbook_name``, ``{county}`` is a placeholder for the county ID.
    """

    editions: Mapping[str, str]
    lookup: str
    years: str
    output: str
    classes: Mapping[str, str] = field(default_factory=STANDARD_CLASSES.copy)
    rules: Sequence[RuleGroup] = STANDARD_RULES
    edition_years: Mapping[str, Sequence[str]] = field(default_factory=dict)
    measures: Measures = Measures()
    workbook_name: str = WORKBOOK_NAME

    def __post_init__(self):
        if "/" in self.workbook_name or not self.workbook_name.endswith(".xlsx"):
            raise ValueError("A workbook's name must end in .xlsx and have no folder")
        if not self.editions:
            raise ValueError("There must be at least one edition")
        for edition, columns in self.edition_years.items():
            if (
                edition not in self.editions
                or isinstance(columns, str)
                or len(columns) < 2
            ):
                raise ValueError(
                    f"Edition {edition} needs a folder and two years or more"
                )

    def years_of(self, edition: str) -> Sequence[str]:
        """Return an edition's year columns. Defaults to T1 and T2, plus T3 for the latest one."""
        default_columns = (
            ("T1", "T2", "T3") if edition == max(self.editions) else ("T1", "T2")
        )
        return self.edition_years.get(edition, default_columns)

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys match the field names."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            if "rules" in values:
                values["rules"] = [RuleGroup(**group) for group in values["rules"]]
            values["measures"] = Measures(**values.get("measures", {}))
            return cls(**values)
        except TypeError as exc:
            raise ValueError(
                f"{path} has a missing or unknown setting: {exc}"
            ) from None
