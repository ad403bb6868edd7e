"""Jobs over the scan dataset (``scan_images``) and the input folders (``scan_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsieve.operators.inference import ModelLoader
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.scans import catalog, extraction, ocr, sampling
from billsieve.session import output_folder
from billsieve.sources.folders import list_scan_folders
from billsieve.sources.tables import read_table, write_table


def _load_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "scan_files"))


def sample_scans_to_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a sequentially numbered 1% sample of the training scans, split evenly between 'pdfs' and 'png'."""
    saved_df = sampling.save_sample_to_folders(
        read_table(spark, data_dir, "scan_images"), output_folder(spark, out_dir)
    )
    return saved_df.select("position", "image_id", "folder")


def sample_scans_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a 1% sample of the test scans under sequentially numbered keys."""
    sample_df = sampling.publish_sample_to_store(
        read_table(spark, data_dir, "scan_images"), output_folder(spark, out_dir)
    )
    return sample_df.select("position", "path", "image_id", "uploaded")


def scan_file_catalog(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Report whether each listed file is an input and how many inputs share its output name.

    If ``store_dir`` is set, list the files under it and ``data_dir`` instead of reading ``scan_files``.
    """
    if store_dir:
        return catalog.catalog_files(list_scan_folders(spark, data_dir, store_dir))
    return catalog.catalog_files(read_table(spark, data_dir, "scan_files"))


def ocr_scan_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ocr_engine: ModelLoader,
) -> DataFrame:
    """Run the given OCR engine on every scan, quarantining unreadable ones."""
    images_df = ensure_parallelism(read_table(spark, data_dir, "scan_images"))
    return ocr.save_ocr_texts(images_df, ocr_engine, output_folder(spark, out_dir))


def scans_to_raw_text(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    language_model: ModelLoader | None = None,
) -> DataFrame:
    """Send each input's OCR text to a language model and save one raw-text record per invoice."""
    saved_df = ocr.save_raw_texts(
        read_table(spark, data_dir, "scan_files"),
        output_folder(spark, out_dir),
        language_model,
    )
    return saved_df.select("file_name", "path", "invoice_text", "raw_text")


def extract_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each scan's invoice number, dates and tax number."""
    return extraction.parse_headers(_load_scans(spark, data_dir))


def extract_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the e-mail addresses, phone numbers and websites from each scan."""
    return extraction.parse_contacts(_load_scans(spark, data_dir))


def extract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each scan's printed totals and check that they reconcile."""
    return extraction.parse_totals(_load_scans(spark, data_dir))


def extract_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line items from each scan."""
    return extraction.parse_line_items(_load_scans(spark, data_dir))


def extract_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each scan's vendor, buyer, bank, notes and terms."""
    return extraction.parse_parties(_load_scans(spark, data_dir))


def scans_to_invoice_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an invoice document for each input without using a language model, flagging the complete ones."""
    documents_df = extraction.build_documents(read_table(spark, data_dir, "scan_files"))
    return write_table(documents_df, output_folder(spark, out_dir), "invoice_files")
