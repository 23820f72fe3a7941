"""Queries over downloaded history files: audit, analysis and export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs import analysis
from candlemill.jobs.export import export_histories
from candlemill.operators import records
from candlemill.plans.defaults import FEATURED_TICKER, HISTORY_END, HISTORY_START
from candlemill.schemas import DAILY_RECORD
from candlemill.sources.history_files import read_history_files
from candlemill.sources.spreading import repartition_if_few_splits
from candlemill.sources.tables import read_table, table_path
from candlemill.workspace import new_run_folder


def scan_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each history file's parse status and contents to identify downloads that need a retry."""
    files_df = read_history_files(spark, table_path(data_dir, "history_files"))
    return records.describe_history_files(repartition_if_few_splits(files_df))


def history_close_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting close prices across downloads, to explain why a rerun changed a report."""
    files_df = read_history_files(spark, table_path(data_dir, "history_files"))
    return records.conflicting_closes(repartition_if_few_splits(files_df))


def stock_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse all history files, write a report and a daily table, and return the report (one row per ticker)."""
    outputs = analysis.AnalysisOutputs.named_after(
        "market", new_run_folder(spark, "analysis")
    )
    analysis.analyse_histories(spark, table_path(data_dir, "history_files"), outputs)
    return analysis.read_report(spark, outputs.report)


def indicator_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the indicators for every downloaded bar."""
    output_dir = new_run_folder(spark, "indicator-table")
    analysis.write_indicator_table(
        analysis.bars_with_indicators(spark, table_path(data_dir, "history_files")),
        output_dir,
    )
    return analysis.read_indicator_table(spark, output_dir)


def ticker_analysis_entry(
    spark: SparkSession, data_dir: str, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Analyse one ticker's files, write outputs named after the ticker, and return its report."""
    source_path = table_path(data_dir, "history_files")
    output_dir = new_run_folder(spark, "analysis")
    return analysis.read_report(
        spark, analysis.analyse_ticker(spark, source_path, output_dir, ticker).report
    )


def export_daily_history(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Export a date range of daily bars as one history file per ticker, and return the exported records."""
    output_dir = new_run_folder(spark, "export")
    export_histories(read_table(spark, data_dir, "daily_bars"), output_dir, start, end)
    record_format = {**DAILY_RECORD, "volume": ("Volume", "bigint")}
    files_df = records.parse_history_files(
        read_history_files(spark, output_dir), record_format
    )
    return records.history_records(files_df, record_format).select(*record_format)
