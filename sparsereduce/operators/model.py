"""The projection as an ML estimator and model: fit, transform, save, load, load-or-fit.

Fitting reads no values. It needs the width ``m`` (from the data or an argument) and, when
``p`` is chosen by the Johnson-Lindenstrauss bound, the row count; the matrix is then a pure
function of ``(m, p, density, seed)``. ``transform`` adds one column expression: an Arrow UDF
that gets the matrix rows a batch needs inside the worker, so the plan is scan ->
project -> sink with no exchange, and nothing the size of the matrix is shipped. Rows of a generated
matrix are rebuilt; those of a matrix given as a table (exported from elsewhere) are read from sorted files.

Estimator and model are stages of an ML pipeline: they can be fitted, saved and loaded with a classifier.
"""

from __future__ import annotations

import json
import uuid
import warnings

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsereduce import session as S
from sparsereduce.functions.vectors import make_vector, to_entries, width_of
from sparsereduce.operators.matrix import (
    GeneratedRows,
    MatrixSpec,
    jl_min_dim,
    random_matrix,
)
from sparsereduce.operators.product import matmul
from sparsereduce.operators.project import project_column
from sparsereduce.operators.stored_rows import StoredRows, store_rows
from sparsereduce.sources.tables import from_ml_vector


def shape(df: DataFrame, vec: str = "features") -> tuple[int, int | None]:
    """``(n_rows, n_features)`` in one aggregate; mixed widths raise an error naming both."""
    width = width_of(from_ml_vector(vec) if isinstance(df.schema[vec].dataType, VectorUDT) else vec)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min(width).alias("lo"), F.max(width).alias("hi")).first()
    if r["lo"] is not None and r["lo"] != r["hi"]:
        raise ValueError(f"mixed vector widths: {r['lo']} and {r['hi']}")
    return int(r["n"]), (int(r["lo"]) if r["lo"] is not None else None)


def split_by_width(df: DataFrame, n_features: int, vec: str = "features") -> tuple[DataFrame, DataFrame]:
    """Rows a model of width ``n_features`` can project, and the others with a reason.

    Null vectors are kept (they project to null). The reason names both widths.
    """
    w = width_of(F.col(vec))
    ok = F.col(vec).isNull() | (w == n_features)
    bad = df.where(~ok).withColumn(
        "reason", F.concat(F.lit("width "), w.cast("string"), F.lit(f" differs from the model's {n_features}"))
    )
    return df.where(ok), bad


class ProjectionSettings(HasInputCol, HasOutputCol, HasSeed):
    """Settings that the estimator and the model share."""

    nFeatures = Param(Params._dummy(), "nFeatures", "width of the vectors; 0: as found in the data", TypeConverters.toInt)
    nComponents = Param(
        Params._dummy(), "nComponents", "width of the projected vectors; 0: by the Johnson-Lindenstrauss bound", TypeConverters.toInt
    )
    density = Param(Params._dummy(), "density", "share of non-zero matrix cells; 0: 1 / sqrt(nFeatures)", TypeConverters.toFloat)
    mlVectors = Param(Params._dummy(), "mlVectors", "give ML vectors instead of their stored layout", TypeConverters.toBoolean)

    @property
    def input_col(self) -> str:
        return self.getInputCol()

    @property
    def output_col(self) -> str:
        return self.getOutputCol() if self.isSet(self.outputCol) else self.getInputCol()

    def _set_columns(self, input_col: str, output_col: str | None, ml_vectors: bool) -> None:
        self._setDefault(inputCol="features")
        self._set(inputCol=input_col, mlVectors=ml_vectors)
        if output_col:
            self._set(outputCol=output_col)


class SparseProjectionModel(Model, ProjectionSettings, MLReadable, MLWritable):
    """A fitted projection: a generated matrix, or one given as a table.

    ``transform`` takes ML vectors or their stored layout. It gives ML vectors with ``ml_vectors``, which other
    stages of an ML pipeline need, and otherwise the stored layout, on which SQL functions work.
    """

    def __init__(self, spec: MatrixSpec | None = None, matrix: DataFrame | None = None, input_col: str = "features",
                 output_col: str | None = None, ml_vectors: bool = False):
        super().__init__()
        self.matrix = matrix
        self._rows = None
        self._set_columns(input_col, output_col, ml_vectors)
        if spec is not None:
            self._set(nFeatures=spec.n_features, nComponents=spec.n_components, density=spec.density, seed=spec.seed)

    @property
    def spec(self) -> MatrixSpec:
        """Shape, density and seed of the matrix."""
        return MatrixSpec(*(self.getOrDefault(p) for p in (self.nFeatures, self.nComponents, self.density, self.seed)))

    @property
    def n_features(self) -> int:
        return self.getOrDefault(self.nFeatures)

    @property
    def n_components(self) -> int:
        return self.getOrDefault(self.nComponents)

    def cells(self, spark: SparkSession) -> DataFrame:
        """The matrix as ``(feature, component, weight)``."""
        return self.matrix if self.matrix is not None else random_matrix(spark, self.spec)

    def rows(self) -> GeneratedRows | StoredRows:
        """How workers get the matrix rows of a batch. A matrix table is written once, sorted by feature."""
        if self.matrix is None:
            return GeneratedRows(self.spec)
        if self._rows is None:
            self._rows = store_rows(self.matrix)
        return self._rows

    def projection(self, spark: SparkSession, vec: Column | str | None = None, ml_vectors: bool = False) -> Column:
        """The projection of a vector column as a column."""
        return project_column(vec if vec is not None else self.input_col, self.rows(), self.n_components, self.n_features, ml_vectors)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ml_vectors = self.getOrDefault(self.mlVectors)
        return dataset.withColumn(self.output_col, self.projection(dataset.sparkSession, ml_vectors=ml_vectors))

    def transform_by_join(self, dataset: DataFrame) -> DataFrame:
        """The same projection of vectors in the stored layout, as a join on feature: entries -> join -> grouped sum -> vectors.

        It shuffles the products but reads the matrix only once, which pays when the matrix is far larger than what
        workers hold. The rows are written once with a generated key, as they are read twice.
        """
        vec, size = F.col(self.input_col), width_of(F.col(self.input_col))
        refused = F.raise_error(F.concat(
            F.lit("vector width "), size.cast("string"), F.lit(f" differs from the model's width {self.n_features}")
        ))
        fitting = F.when(vec.isNull() | (size == self.n_features), vec).otherwise(refused)
        folder = S.fresh_folder(dataset.sparkSession, "keyed")
        dataset.withColumn(self.input_col, fitting).withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
        keyed = dataset.sparkSession.read.parquet(folder)
        cells = matmul(to_entries(keyed, "_row", self.input_col), self.cells(dataset.sparkSession), id_col="_row")
        in_order = F.array_sort(F.collect_list(F.struct("component", "value")))
        made = cells.groupBy("_row").agg(in_order.alias("_cells"))
        stored = F.coalesce("_cells", F.array())
        projected = F.when(vec.isNotNull(), make_vector(F.lit(self.n_components), stored["component"], stored["value"]))
        return keyed.join(made, "_row", "left").withColumn(self.output_col, projected).drop("_row", "_cells")

    # ---- persistence -----------------------------------------------------------------

    def params_json(self) -> str:
        d = self.spec.as_dict()
        d |= {"kind": "generated" if self.matrix is None else "table", "input_col": self.input_col, "output_col": self.output_col}
        return json.dumps(d, sort_keys=True)

    def save(self, path: str, spark: SparkSession | None = None) -> None:
        """Write ``params.json``, the ``matrix`` Parquet table and the ``metadata`` of an ML stage."""
        writer = self.write()
        (writer.session(spark) if spark else writer).save(path)

    def write(self) -> MLWriter:
        return ProjectionWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ProjectionReader(cls)

    @staticmethod
    def read_params(spark: SparkSession, path: str) -> dict:
        return json.loads(S.read_text_file(spark, f"{path}/params.json"))


class ProjectionWriter(MLWriter):
    """Publishes a model as a whole: it is written to a fresh sibling folder, then renamed into place."""

    def __init__(self, model: SparseProjectionModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        if S.path_exists(spark, path):
            raise FileExistsError(f"a model is already stored at {path}")
        folder, _, name = path.rstrip("/").rpartition("/")
        if folder:
            S.make_folder(spark, folder)
        staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
        model.cells(spark).write.parquet(f"{staging}/matrix")
        DefaultParamsWriter.saveMetadata(model, staging, spark)
        S.write_text_file(spark, f"{staging}/params.json", model.params_json())
        if not S.rename_path(spark, staging, path):
            S.delete_own_path(spark, staging)
            raise OSError(f"could not publish the model at {path}")


class ProjectionReader(MLReader):
    """Reads what :class:`ProjectionWriter` has written."""

    def __init__(self, kind: type[SparseProjectionModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SparseProjectionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        given = SparseProjectionModel.read_params(self.sparkSession, path)["kind"] == "table"
        model = self.kind(matrix=self.sparkSession.read.parquet(f"{path}/matrix") if given else None)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class SparseProjector(Estimator, ProjectionSettings, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of a sparse random projection ``m -> p``, also as a stage of an ML pipeline.

    ``n_components`` is an int or ``"auto"`` (the Johnson-Lindenstrauss width at ``eps`` for
    the fitted row count). ``n_features`` defaults to the width found in the data. The fitted model gives ML vectors.
    """

    eps = Param(Params._dummy(), "eps", "tolerated distortion when the width is chosen by the bound", TypeConverters.toFloat)

    def __init__(self, n_components="auto", density="auto", seed: int = 123, eps: float = 0.2,
                 n_features: int | None = None, input_col: str = "features", output_col: str | None = None,
                 ml_vectors: bool = True):
        super().__init__()
        if n_components != "auto" and int(n_components) < 1:
            raise ValueError(f"n_components must be at least 1, got {n_components}")
        if not (0.0 < eps < 1.0):
            raise ValueError(f"eps must lie in (0, 1), got {eps}")
        if density not in (None, "auto") and not (0.0 < float(density) <= 1.0):
            raise ValueError(f"density must lie in (0, 1], got {density}")
        self._set_columns(input_col, output_col, ml_vectors)
        self._set(
            nComponents=0 if n_components == "auto" else int(n_components), density=0.0 if density in (None, "auto") else density,
            seed=seed, eps=eps, nFeatures=n_features or 0,
        )

    def resolve(self, dataset: DataFrame | None) -> MatrixSpec:
        """Shape, density and seed of the matrix for a table. Its values are never read."""
        m, p, density, seed, eps = (
            self.getOrDefault(x) for x in (self.nFeatures, self.nComponents, self.density, self.seed, self.eps)
        )
        if not p:
            n_rows, found = shape(dataset, self.input_col)
            m = m or found
            p = jl_min_dim(n_rows, eps)
        elif not m:
            _, m = shape(dataset, self.input_col)
        if not m:
            raise ValueError("the width is unknown: the table holds no vector and n_features is not given")
        if p > m:
            warnings.warn(f"n_components {p} exceeds n_features {m}", stacklevel=2)
        return MatrixSpec.create(m, p, density or "auto", seed)

    def _fit(self, dataset: DataFrame) -> SparseProjectionModel:
        output_col = self.output_col if self.isSet(self.outputCol) else None
        return SparseProjectionModel(self.resolve(dataset), None, self.input_col, output_col, self.getOrDefault(self.mlVectors))


def model_path(model_dir: str, n_components: int) -> str:
    return f"{model_dir.rstrip('/')}/p={int(n_components)}"


def load_or_fit(spark: SparkSession, model_dir: str, spec: MatrixSpec) -> tuple[SparseProjectionModel, str]:
    """Reuse the model stored for ``spec.n_components`` or fit and store one.

    Returns ``(model, 'load' | 'fit')``. A stored model with other parameters raises an error
    naming both parameter sets and is left unchanged.
    """
    path = model_path(model_dir, spec.n_components)
    if S.path_exists(spark, f"{path}/params.json"):
        stored = SparseProjectionModel.read_params(spark, path)
        wanted = spec.as_dict()
        same = all(
            (abs(float(stored[k]) - float(v)) <= 1e-15 * max(1.0, abs(float(v)))) if k == "density" else int(stored[k]) == int(v)
            for k, v in wanted.items()
        )
        if not same:
            got = {k: stored[k] for k in wanted}
            raise ValueError(f"stored model at {path} has parameters {got}, requested {wanted}")
        return SparseProjectionModel.load(path), "load"
    model = SparseProjectionModel(spec)
    model.save(path, spark)
    return model, "fit"


def table_model(matrix: DataFrame, n_features: int, n_components: int) -> SparseProjectionModel:
    """A model over a matrix given as a table ``(feature, component, weight)``."""
    density = matrix.count() / float(n_features * n_components)
    spec = MatrixSpec(int(n_features), int(n_components), max(min(density, 1.0), 1e-300), 0)
    return SparseProjectionModel(spec, matrix.select(
        F.col("feature").cast("int"), F.col("component").cast("int"), F.col("weight").cast("float")))
