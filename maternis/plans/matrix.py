"""The 20-column model matrix of visits and the parameters that produce it.

Order matters and follows the data: impute, then cap, then derive log
coverage, one-hot encode, and robust-scale nine continuous columns.  Each
fitted step's parameters are kept as a small table, so scoring applies exactly
the same transformation to new rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maternis.operators import features as fx
from maternis.operators.quantiles import exact_quantiles
from maternis.operators.sampling import sample_keys
from maternis.plans.visits import visit_features
from maternis.session import ensure_checkpoint_dir
from maternis.sources.sinks import ROWS_PER_FILE, code_version, input_version, publish_folder, published_folder
from maternis.tables import LANDED_SYSTEMS

MEDIAN_COLUMNS = ["nu_peso", "nu_altura", "nu_imc", "nu_imc_pre_gestacional", "ganho_imc", "taxa_sifilis_gest",
                  "taxa_toxo_gest", "taxa_mortalidade_materna", "log_taxa_sifilis_gest", "cnes_hospitais"]
MODE_COLUMNS = ["escolaridade", "raca_cor", "estado_nutricional_cod"]
ZERO_COLUMNS = ["flag_vdrl", "flag_anti_hiv", "flag_ultrassom", "tem_dado_sia", "sinan_sifilis_gest",
                "sinan_toxo_gest", "sinan_dengue", "sinan_zika", "sim_obitos_maternos", "sia_consultas_prenatal"]
CAPPED_COLUMNS = ["nu_peso", "nu_altura", "nu_imc", "nu_imc_pre_gestacional", "ganho_imc", "log_taxa_sifilis_gest",
                  "cnes_hospitais"]
SCALED_COLUMNS = ["nu_imc", "nu_imc_pre_gestacional", "ganho_imc", "nu_peso", "nu_altura", "log_taxa_sifilis_gest",
                  "cnes_hospitais", "cobertura_prenatal_log", "escolaridade"]
# Nutritional status code → one-hot level (obesity grades collapse into one; unknown → adequate).
NUTRITION_LEVELS = {0: "baixo_peso", 1: "adequado", 2: "sobrepeso", 3: "obesidade", 4: "obesidade", 5: "obesidade"}
NUTRITION_ORDER = ["baixo_peso", "adequado", "sobrepeso", "obesidade"]
NUTRITION_DEFAULT = "adequado"
# Race code → one-hot level (unknown → parda).
RACE_LEVELS = {1: "branca", 2: "preta", 3: "amarela", 4: "parda", 5: "indigena"}
RACE_DEFAULT = "parda"
BINARY_COLUMNS = ([f"est_nut_{x}" for x in NUTRITION_ORDER] + [f"raca_{x}" for x in RACE_LEVELS.values()]
                  + ["flag_anti_hiv", "tem_dado_sia"])
MATRIX_COLUMNS = SCALED_COLUMNS + BINARY_COLUMNS
VARIANCE_FLOOR = 0.001
CAPPING_FACTOR = 2.0


@dataclass
class MatrixModel:
    """Fitted parameters of the model matrix."""

    imputation: list = field(default_factory=list)   # (feature, method, value, missing)
    capping: list = field(default_factory=list)      # (feature, rule, lower, upper)
    capped: dict = field(default_factory=dict)       # feature -> values capped
    scaling: list = field(default_factory=list)      # (feature, center, scale)
    variances: dict = field(default_factory=dict)    # feature -> sample variance before scaling

    @property
    def dropped(self) -> list[str]:
        return [c for c, v in self.variances.items() if v is not None and v < VARIANCE_FLOOR]


def _one_hot(code: str, levels: dict, order: list[str], default: str, prefix: str) -> dict:
    level = F.lit(default)
    for value, name in sorted(levels.items(), reverse=True):
        level = F.when(F.col(code) == value, name).otherwise(level)
    return {f"{prefix}{name}": (level == name).cast("int") for name in order}


def unscaled_matrix(imputed_capped: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Imputed, capped rows → the 20 matrix columns before scaling (plus the key and ``carried`` columns)."""
    df = imputed_capped.withColumn(
        "cobertura_prenatal_log", F.log1p(F.col("sia_consultas_prenatal").cast("double")))
    df = df.withColumns({
        **_one_hot("estado_nutricional_cod", NUTRITION_LEVELS, NUTRITION_ORDER, NUTRITION_DEFAULT, "est_nut_"),
        **_one_hot("raca_cor", RACE_LEVELS, list(RACE_LEVELS.values()), RACE_DEFAULT, "raca_"),
    })
    return df.select(
        "source", "row_id", *carried,
        *[F.col(c).cast("double").alias(c) for c in SCALED_COLUMNS],
        *[F.col(c).cast("int").alias(c) for c in BINARY_COLUMNS],
    )


def fit_matrix_model(features: DataFrame) -> MatrixModel:
    """Fit imputation, capping, scaling and variance parameters over all feature rows."""
    model = MatrixModel()
    model.imputation = fx.fit_imputation(features, MEDIAN_COLUMNS, MODE_COLUMNS, ZERO_COLUMNS)
    imputed = fx.apply_imputation(features, model.imputation)
    model.capping = fx.fit_capping(imputed, CAPPED_COLUMNS, CAPPING_FACTOR)
    model.capped = fx.capped_counts(imputed, model.capping)
    unscaled = unscaled_matrix(fx.apply_capping(imputed, model.capping))
    model.scaling = fx.fit_robust_scaling(unscaled, SCALED_COLUMNS)
    model.variances = fx.sample_variances(unscaled, MATRIX_COLUMNS)
    return model


def apply_matrix_model(features: DataFrame, model: MatrixModel, with_visit: bool = False) -> DataFrame:
    """Transform feature rows into the scaled matrix; a NULL value fails the job.

    ``with_visit`` adds two structs: ``visit``, the feature row as it came, and ``real``,
    its matrix values before scaling.
    """
    carried = ("visit",) if with_visit else ()
    rows = features.withColumn("visit", F.struct(*features.columns)) if with_visit else features
    kept = [c for c in MATRIX_COLUMNS if c not in model.dropped]
    unscaled = unscaled_matrix(fx.apply_capping(fx.apply_imputation(rows, model.imputation), model.capping), carried)
    if with_visit:
        unscaled, carried = unscaled.withColumn("real", F.struct(*kept)), ("visit", "real")
    scaled = fx.apply_scaling(unscaled, model.scaling)
    checked = scaled.withColumns(fx.require_not_null(kept, "model matrix has a NULL value"))
    return checked.select("source", "row_id", *carried, *kept)


def store_root(spark: SparkSession, base_dir: str, purpose: str) -> str:
    """Folder of what the present code derives from the current state of the landed tables for ``purpose``."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}/{code_version()}/{input_version(spark, base_dir, LANDED_SYSTEMS)}"


def fitted_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, MatrixModel]:
    """Visit features and the parameters fitted on them, stored once per version of the code and state of the input files."""
    root = store_root(spark, base_dir, "visit-matrix")
    folder = published_folder(spark, root)
    if folder is None:
        folder = f"{root}/{uuid.uuid4().hex}"
        visit_features(spark, base_dir).write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/features")
        model = fit_matrix_model(spark.read.parquet(f"{folder}/features"))
        for name, table in parameter_tables(spark, model).items():
            table.coalesce(1).write.parquet(f"{folder}/{name}")
        publish_folder(spark, root, folder)
    return spark.read.parquet(f"{folder}/features"), load_parameters(spark, folder)


def build_cluster_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled 20-column model matrix of the cleaned visits."""
    features, model = fitted_features(spark, base_dir)
    return apply_matrix_model(features, model)


def imputation_table(spark: SparkSession, model: MatrixModel) -> DataFrame:
    return spark.createDataFrame(model.imputation, "feature string, method string, value double, missing bigint")


def capping_table(spark: SparkSession, model: MatrixModel) -> DataFrame:
    rows = [(c, rule, lo, hi, model.capped.get(c, 0)) for c, rule, lo, hi in model.capping]
    return spark.createDataFrame(rows, "feature string, rule string, lower double, upper double, capped bigint")


def scaling_table(spark: SparkSession, model: MatrixModel) -> DataFrame:
    return spark.createDataFrame(model.scaling, "feature string, center double, scale double")


def variance_table(spark: SparkSession, model: MatrixModel) -> DataFrame:
    rows = sorted(((c, v, v is not None and v < VARIANCE_FLOOR) for c, v in model.variances.items()),
                  key=lambda r: (r[1] is None, r[1]))
    return spark.createDataFrame(rows, "feature string, variance double, dropped boolean")


def parameter_tables(spark: SparkSession, model: MatrixModel) -> dict[str, DataFrame]:
    """All fitted parameters as small tables."""
    return {"imputation": imputation_table(spark, model), "capping": capping_table(spark, model),
            "scaling": scaling_table(spark, model), "variances": variance_table(spark, model)}


def load_parameters(spark: SparkSession, folder: str) -> MatrixModel:
    """Read what ``parameter_tables`` wrote; it transforms rows exactly as the fitted parameters."""
    def rows(name: str) -> list:
        return spark.read.parquet(f"{folder}/{name}").orderBy("feature").collect()

    capping = rows("capping")
    return MatrixModel(
        imputation=[tuple(r) for r in rows("imputation")],
        capping=[(r["feature"], r["rule"], r["lower"], r["upper"]) for r in capping],
        capped={r["feature"]: r["capped"] for r in capping},
        scaling=[tuple(r) for r in rows("scaling")],
        variances={r["feature"]: r["variance"] for r in rows("variances")})


def imputation_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill value, method and missing count per visit feature."""
    _, model = fitted_features(spark, base_dir)
    return imputation_table(spark, model)


def capping_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier bounds and capped counts per continuous feature."""
    _, model = fitted_features(spark, base_dir)
    return capping_table(spark, model)


def scaling_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and IQR of the nine continuous matrix columns."""
    _, model = fitted_features(spark, base_dir)
    return scaling_table(spark, model)


def low_variance_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample variance of each matrix column before scaling, and whether it is dropped."""
    _, model = fitted_features(spark, base_dir)
    return variance_table(spark, model)


def scaled_medians_ok(matrix: DataFrame, tolerance: float = 1e-6) -> bool:
    """Every scaled column has its exact median within ``tolerance`` of 0."""
    cols = [c for c in SCALED_COLUMNS if c in matrix.columns]
    meds = exact_quantiles(matrix, [], cols, [0.5]).collect()
    return all(abs(r["value"]) <= tolerance for r in meds)


def reproducible_sample(spark: SparkSession, base_dir: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """``size`` model rows chosen uniformly for ``seed``, by key."""
    features = visit_features(spark, base_dir)
    return sample_keys(features, ["source", "row_id"], size, seed)
