"""The feature catalog as driver-side metadata.

The catalog is a fixed, ten-row metadata table (it does not grow with the
data), so it is the one table the engine collects: its rows steer which
columns are scored and how.  Everything that scales stays in DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Feature:
    position: int
    feature: str
    name: str
    label: str
    type: str
    direction: str | None
    scale: str | None
    bands: int | None
    ticks: tuple[int, ...] | None
    options: tuple[str, ...] | None

    @property
    def sign(self) -> float:
        return -1.0 if self.direction == "negative" else 1.0

    @property
    def is_log(self) -> bool:
        return self.scale == "log"

    @property
    def is_categorical(self) -> bool:
        return self.type == "categorical"

    def sorted_scaled(self, label: str | None) -> float | None:
        """A label's place among the distinct options sorted by code point, over m - 1."""
        if label is None or not self.options or label not in self.options:
            return None
        distinct = sorted(set(self.options))
        m = len(distinct)
        return 0.0 if m == 1 else distinct.index(label) / (m - 1)

    def declared_index(self, label: str | None) -> int | None:
        if label is None or not self.options or label not in self.options:
            return None
        return self.options.index(label)


@dataclass(frozen=True)
class Catalog:
    features: tuple[Feature, ...]
    score: Feature

    @property
    def max_bands(self) -> int:
        return max((f.bands or 0) for f in self.features + (self.score,))

    def by_column(self, column: str) -> Feature:
        for f in self.features:
            if f.feature == column:
                return f
        raise KeyError(column)

    def columns(self) -> list[str]:
        return [f.feature for f in self.features]

    def lookup(self) -> dict[str, str]:
        """Display name or column name -> column name, for selectable features."""
        out: dict[str, str] = {}
        for f in self.features:
            out.setdefault(f.name, f.feature)
        for f in self.features:
            out.setdefault(f.feature, f.feature)
        return out


def collect_catalog(parsed: DataFrame) -> Catalog:
    """Collect the parsed catalog (see ``tables.parse_catalog``) in position order."""
    rows = parsed.orderBy("position").collect()
    feats = [
        Feature(
            position=r["position"],
            feature=r["feature"],
            name=r["name"],
            label=r["label"],
            type=r["type"],
            direction=r["direction"],
            scale=r["scale"],
            bands=r["bands"],
            ticks=tuple(r["ticks"]) if r["ticks"] is not None else None,
            options=tuple(r["options"]) if r["options"] is not None else None,
        )
        for r in rows
    ]
    score = [f for f, r in zip(feats, rows) if r["is_score"]][0]
    return Catalog(features=tuple(f for f in feats if f is not score), score=score)
