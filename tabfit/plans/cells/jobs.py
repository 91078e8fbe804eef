"""Jobs that standardize 30 correlated measurements and reduce them to four principal components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.values import is_finite
from tabfit.functions.vectors import numeric_array
from tabfit.models.components import PrincipalComponents
from tabfit.operators.frames import is_usable
from tabfit.operators.scaling import ColumnScaler
from tabfit.plans.catalog import CELL_LINES, CELL_MEASUREMENTS, CELL_SAMPLES, EMBEDDINGS
from tabfit.plans.results import JobResult
from tabfit.sources.numbered_rows import parse_numbered_rows
from tabfit.sources.quarantine import Screened
from tabfit.streaming.runs import StreamRun
from tabfit.tables.workspace import new_run_path

N_COMPONENTS = 4
EMBEDDING_SIZE = 64


def parse_cell_lines(lines: DataFrame, strict: bool = False) -> Screened:
    """Parse lines into a row number and 30 measurements; if ``strict``, fail on malformed lines."""
    parse_result = parse_numbered_rows(lines, len(CELL_MEASUREMENTS))
    return parse_result.strict() if strict else parse_result


def reduce_cell_files(
    lines: DataFrame, output_dir: str, k: int = N_COMPONENTS, strict: bool = False
) -> JobResult:
    """Fit PCA with ``k`` components on the sample files and project every valid line.

    Lines are parsed once and written to the ``samples`` table under ``output_dir``, along with the
    quarantined lines.
    """
    spark = lines.sparkSession
    samples = parse_cell_lines(lines, strict).store(f"{output_dir}/samples")
    measurements = F.col("measurements")
    pca = PrincipalComponents.fit(
        samples.accepted, measurements, len(CELL_MEASUREMENTS), k
    )
    projected_df = pca.project(samples.accepted, measurements)
    tables = {
        "projections": projected_df.select("line_id", *pca.columns),
        "variance": pca.variance(spark),
        "loadings": pca.loadings(spark, CELL_MEASUREMENTS),
        "quarantine": samples.quarantined,
    }
    return JobResult(tables, pca)


def project_line_stream(
    lines: DataFrame, pca: PrincipalComponents, run: StreamRun
) -> Screened:
    """Append the PCA projection of each streamed line to the ``projections`` table."""
    projected_df = pca.project(parse_cell_lines(lines).lines, F.col("measurements"))
    return run.append(Screened(projected_df.drop("measurements")), "projections")


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Return the archived samples whose measurements are all finite."""
    return samples.filter(is_usable(samples, CELL_MEASUREMENTS))


def fit_archive_pca(samples: DataFrame, k: int = N_COMPONENTS) -> PrincipalComponents:
    """Fit the top ``k`` principal components on the archived samples."""
    measurements = numeric_array(CELL_MEASUREMENTS)
    return PrincipalComponents.fit(
        filter_complete_samples(samples), measurements, len(CELL_MEASUREMENTS), k
    )


def cell_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample data line with status ``ok`` and its measurements, or its parse error."""
    parsed_df = parse_cell_lines(CELL_LINES.table(spark, data_dir)).lines
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return parsed_df.select("line_id", status, "row_no", "measurements")


def cell_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four principal component scores for each valid line in the sample files."""
    result = reduce_cell_files(
        CELL_LINES.table(spark, data_dir), new_run_path(spark, "cell-pca")
    )
    return result.tables["projections"]


def cell_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the archived measurements to unit standard deviation."""
    samples = filter_complete_samples(CELL_SAMPLES.table(spark, data_dir))
    scaler = ColumnScaler.fit(samples, CELL_MEASUREMENTS)
    return samples.select("sample_id", scaler.scaled().alias("scaled"))


def cell_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each of the four components fitted on the archive."""
    return fit_archive_pca(CELL_SAMPLES.table(spark, data_dir)).variance(spark)


def cell_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's loadings on the four components fitted on the archive."""
    pca = fit_archive_pca(CELL_SAMPLES.table(spark, data_dir))
    return pca.loadings(spark, CELL_MEASUREMENTS)


def cell_projection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project streaming samples onto the principal components fitted on the archive."""
    pca = fit_archive_pca(CELL_SAMPLES.table(spark, data_dir))
    run = StreamRun.fresh(spark, "cell-projections")
    projections = project_line_stream(CELL_LINES.stream(spark, data_dir), pca, run)
    return projections.accepted.select("line_id", *pca.columns)


def embedding_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four principal component scores for each finite embedding of the expected size."""
    is_valid = (F.size("embedding") == EMBEDDING_SIZE) & F.forall(
        "embedding", is_finite
    )
    embeddings = EMBEDDINGS.table(spark, data_dir).filter(is_valid)
    vector = F.col("embedding")
    pca = PrincipalComponents.fit(embeddings, vector, EMBEDDING_SIZE, N_COMPONENTS)
    return pca.project(embeddings, vector).select("vec_id", *pca.columns)
