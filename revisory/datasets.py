"""Source dataset definitions: the filters that select fact rows, and the raw column mappings."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from revisory.tables import METRIC_COLUMNS, Table, figures_table, history_table

METRO_AREA_PREFIX = "2021S0503"

# The first three raw columns are the same in every dataset.
YEAR_CELL = "c01"
NAME_CELL = "c02"
AREA_CELL = "c03"


@dataclass(frozen=True)
class Label:
    """A categorical raw column and its accepted values. If none are given, any non-null is valid."""

    rule: str
    cell: str
    accepted: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """A numeric raw column, parsed with at most 18 digits and ``scale`` decimal places."""

    column: str
    cell: str
    scale: int = 0

    @property
    def type(self) -> str:
        return f"decimal(18,{self.scale})" if self.scale else "bigint"


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source table at a single grain. Drives conforming, validation and versioning.

    ``dimensions`` maps each business key column other than area and year to its raw column.
    ``hashed_cells`` lists the raw columns whose text is hashed for change detection.
    """

    name: str
    table_id: str
    labels: tuple[Label, ...]
    dimensions: Mapping[str, str]
    measure: Measure
    unit_cell: str
    hashed_cells: tuple[str, ...]

    @property
    def key(self) -> tuple[str, ...]:
        return ("cma_dguid", "ref_year", *self.dimensions)

    @property
    def cells(self) -> list[str]:
        """All raw columns required to conform this dataset."""
        base_cells = {
            YEAR_CELL,
            NAME_CELL,
            AREA_CELL,
            self.measure.cell,
            self.unit_cell,
        }
        label_cells = (label.cell for label in self.labels)
        return sorted(
            base_cells.union(label_cells, self.dimensions.values(), self.hashed_cells)
        )

    @property
    def _types(self) -> dict[str, str]:
        return dict.fromkeys(self.dimensions, "string") | {
            self.measure.column: self.measure.type
        }

    @cached_property
    def figures(self) -> Table:
        return figures_table(f"{self.name}_unhashed_figures", self._types)

    @cached_property
    def history(self) -> Table:
        return history_table(f"{self.name}_history", self._types, self.key)

    @property
    def key_check(self) -> str:
        return f"{self.name.upper()}_BUSINESS_KEY_UNIQUENESS"

    @property
    def grain_reason(self) -> str:
        return f"INVALID_{self.name.upper()}_GRAIN"


POPULATION = Dataset(
    name="population",
    table_id="17-10-0148-01",
    labels=(
        Label("GENDER", "c04", ("Total - gender",)),
        Label("AGE", "c05", ("All ages",)),
    ),
    dimensions={},
    measure=Measure("population", "c12"),
    unit_cell="c06",
    hashed_cells=("c02", "c03", "c01", "c12", "c06"),
)

LABOUR = Dataset(
    name="labour",
    table_id="14-10-0461-01",
    labels=(
        Label("GENDER", "c05", ("Total - Gender",)),
        Label("AGE", "c06", ("15 years and over",)),
        Label("METRIC", "c04", tuple(METRIC_COLUMNS)),
    ),
    dimensions={"metric_name": "c04"},
    measure=Measure("metric_value", "c13", scale=3),
    unit_cell="c07",
    hashed_cells=("c02", "c03", "c01", "c04", "c13", "c07"),
)

# Core datasets: every load run validates batches against them and updates their history tables.
DATASETS = (POPULATION, LABOUR)
HISTORIES = tuple(dataset.history for dataset in DATASETS)

# Union of all datasets' key columns. Columns that do not apply to a dataset are null in its rows.
BUSINESS_KEY = tuple(
    dict.fromkeys(name for dataset in DATASETS for name in dataset.key)
)
