"""Feature design: standardised numeric columns and one-hot categorical levels.

A design is fitted in one aggregation pass (means, population deviations and
the distinct levels of each categorical column).  As a pipeline stage it looks
levels up in a table and gives sparse vectors, so any number of levels works.

Conventions, fixed so that named coefficients are comparable across runs:
- numeric features come after categorical ones unless ``numeric_first``;
  each is (x - mean) / scale with the population deviation as scale (1 when
  it is 0), named ``num__<column>``;
- levels are sorted (numbers as numbers, text by code point, false before
  true), a null level comes last and is written ``nan``; the first level is
  dropped; each other level is a 0/1 feature ``cat__<column>_<level>``;
- a level not seen when fitting (or a null without a null level) gives all
  zeros.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LEVELS = 1_000_000  # names of levels are held by the driver and sent to tasks: some 30 MB


def level_text(value, kind: str) -> str:
    """How a level is written in feature names."""
    if value is None:
        return "nan"
    if kind == "bool":
        return "True" if value else "False"
    if kind == "number":
        return repr(float(value))
    return str(value)


def _lookup_text(value, kind: str) -> str:
    """A level as Spark writes it, marked so that no text looks like a missing value."""
    return "null" if value is None else "=" + (str(value).lower() if kind == "bool" else str(value))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.BooleanType):
        return "bool"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return "number"
    return "text"


def _code_point_key(s: str) -> list[int]:
    return [ord(ch) for ch in s]


@dataclass
class Design:
    """A fitted design: numeric centres/scales and categorical levels."""

    numeric: list[dict] = field(default_factory=list)
    categorical: list[dict] = field(default_factory=list)
    numeric_first: bool = False
    extras: dict = field(default_factory=dict)

    def features(self) -> list[tuple[str, str, str | None]]:
        """(name, source column, level text) per feature, in design order."""
        num = [(f"num__{n['column']}", n["column"], None) for n in self.numeric]
        cat = [(f"cat__{c['column']}_{text}", c["column"], text)
               for c in self.categorical for text in (level_text(x, c["kind"]) for x in c["levels"][1:])]
        return num + cat if self.numeric_first else cat + num

    def names(self) -> list[str]:
        return [f[0] for f in self.features()]

    def widest(self) -> dict:
        """The categorical column with the most levels."""
        return max(self.categorical, key=lambda c: len(c["levels"]))

    def narrow_features(self) -> list[Column]:
        """Expressions of the features, in design order, without those of the widest categorical column."""
        num = [(F.col(f"`{n['column']}`").cast("double") - F.lit(n["mean"])) / F.lit(n["scale"]) for n in self.numeric]
        cat = []
        for c in (c for c in self.categorical if c is not self.widest()):
            col = F.col(f"`{c['column']}`")
            for level in c["levels"][1:]:
                cat.append(F.when(col.isNull() if level is None else (col == F.lit(level)), F.lit(1.0)).otherwise(F.lit(0.0)))
        return num + cat if self.numeric_first else cat + num

    def in_order(self, narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
        """Coefficients in design order, from those of ``narrow_features`` and of the widest column's levels."""
        before = len(self.numeric) if self.numeric_first else 0
        for c in self.categorical:
            if c is self.widest():
                break
            before += max(0, len(c["levels"]) - 1)
        return np.concatenate([narrow[:before], wide[1:], narrow[before:]])

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "categorical": self.categorical,
                           "numeric_first": self.numeric_first})

    @staticmethod
    def from_json(text: str) -> Design:
        d = json.loads(text)
        return Design(d["numeric"], d["categorical"], d["numeric_first"])


def fit_design(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], numeric_first: bool = False,
               max_levels: int = MAX_LEVELS, extras: dict[str, Column] | None = None) -> Design:
    """Fit centres, scales and levels in one pass over ``df``.

    ``extras`` are further aggregates computed in the same pass and kept in
    ``Design.extras`` (for instance the label mean used to shift targets).
    """
    extras = extras or {}
    aggs = [agg.alias(f"x_{name}") for name, agg in extras.items()]
    for i, c in enumerate(numeric):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.count(x).alias(f"n{i}")]
    row = df.agg(*aggs).first() if aggs else None
    found: dict[str, list] = {c: [] for c in categorical}
    if categorical:
        # Distinct levels are found by a distributed aggregation; at most
        # max_levels + 1 of them per column ever reach the driver.
        long = df.select(F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"`{c}`").cast("string").alias("v"),
                                                      F.col(f"`{c}`").isNull().alias("z"))
                                             for j, c in enumerate(categorical)])).alias("e")).select("e.*")
        distinct = long.distinct()
        ranked = distinct.withColumn("_n", F.row_number().over(Window.partitionBy("j").orderBy("v")))
        for r in ranked.filter(F.col("_n") <= max_levels + 1).collect():
            found[categorical[r["j"]]].append(None if r["z"] else r["v"])
    nums = []
    for i, c in enumerate(numeric):
        scale = row[f"s{i}"]
        nums.append({"column": c, "mean": float(row[f"m{i}"] or 0.0),
                     "scale": float(scale) if scale not in (None, 0.0) else 1.0, "rows": int(row[f"n{i}"])})
    cats = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in categorical:
        kind = _kind(types[c])
        values = found[c]
        if len(values) > max_levels:
            raise ValueError(f"column {c} has more than {max_levels} levels")
        levels = [_typed_level(v, types[c]) for v in values if v is not None]
        if kind == "text":
            levels.sort(key=_code_point_key)
        else:
            levels.sort()
        if any(v is None for v in values):
            levels.append(None)
        cats.append({"column": c, "kind": kind, "levels": levels})
    return Design(nums, cats, numeric_first, {name: row[f"x_{name}"] for name in extras} if row else {})


def _typed_level(text: str, dtype: T.DataType):
    """A level read back as text, in its column's Python type."""
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return float(text)
    return text


def layout_rows(design: Design) -> list[tuple[int, str, str, str | None]]:
    """(position, name, source column, level) for every feature."""
    return [(i, *feature) for i, feature in enumerate(design.features())]


class DesignModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted design as a pipeline stage: adds the feature vector column."""

    spec = Param(Params._dummy(), "spec", "fitted design as JSON", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, spec: str = "{}", outputCol: str = "features"):
        super().__init__()
        self._setDefault(spec="{}", outputCol="features")
        self._set(**self._input_kwargs)

    def design(self) -> Design:
        return Design.from_json(self.getOrDefault(self.spec))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Levels are looked up in a table and become sparse vectors, so the plan doesn't grow with their number.

        The first level is not in the table: like an unknown one it has no feature of its own.
        """
        design = self.design()
        num = [f"_n{i}" for i in range(len(design.numeric))]
        out = dataset.withColumns({t: (F.col(f"`{n['column']}`").cast("double") - F.lit(n["mean"])) / F.lit(n["scale"])
                                   for t, n in zip(num, design.numeric, strict=True)})
        used = [c for c in design.categorical if len(c["levels"]) > 1]
        texts, places, cat = ([f"_{kind}{i}" for i in range(len(used))] for kind in ("t", "i", "c"))
        out = out.withColumns({t: F.coalesce(F.concat(F.lit("="), F.col(f"`{c['column']}`").cast("string")), F.lit("null"))
                               for t, c in zip(texts, used, strict=True)})
        for c, text, place in zip(used, texts, places, strict=True):
            levels = [_lookup_text(x, c["kind"]) for x in c["levels"][1:]]
            out = StringIndexerModel.from_labels(levels, text, place, handleInvalid="keep").transform(out)
        if used:
            out = OneHotEncoder(inputCols=places, outputCols=cat, dropLast=True).fit(out).transform(out)
        order = num + cat if design.numeric_first else cat + num
        out = VectorAssembler(inputCols=order, outputCol=self.getOrDefault(self.outputCol), handleInvalid="keep").transform(out)
        return out.drop(*num, *texts, *places, *cat)


class DesignEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a ``DesignModel`` on the training rows."""

    numericCols = Param(Params._dummy(), "numericCols", "numeric columns", typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols: list[str] | None = None, categoricalCols: list[str] | None = None,
                 outputCol: str = "features"):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> DesignModel:
        design = fit_design(dataset, self.getOrDefault(self.numericCols), self.getOrDefault(self.categoricalCols))
        return DesignModel(spec=design.to_json(), outputCol=self.getOrDefault(self.outputCol))
