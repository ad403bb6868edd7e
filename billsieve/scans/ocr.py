"""Run OCR on images and convert the OCR text into one raw-text document per invoice."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    transform,
    when,
)

from billsieve.functions.text import is_blank, null_as_empty
from billsieve.operators.inference import ModelLoader, run_model
from billsieve.operators.parallelism import prevent_aqe_coalescing
from billsieve.scans.catalog import classify_files, is_input, deduplicate_inputs
from billsieve.scans.sampling import has_image
from billsieve.session import run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.formats import read_json_lines, write_json_lines
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.tables import cast_to_schema, observe_counts, write_table

log = logging.getLogger(__name__)

EXTRACTION_PROMPT = """\
Below is the OCR text of one invoice. Write its fields as a single JSON object: invoice number, invoice date \
and due date; the vendor's name and address; the buyer's name, address, e-mail, phone and website; every line \
item with description, quantity, unit price and amount; subtotal, discount, taxes and total amount; bank \
details; notes; terms.

%s

JSON:
"""


def recognise_images(images_df: DataFrame, load_engine: ModelLoader) -> DataFrame:
    """Run OCR, replacing the ``image`` column with ``ocr_text``, ``error`` and ``status``.

    The status is 'no_image' (null or empty image), 'unreadable' (the engine failed), 'blank' or 'read'.
    """
    ocr_df = images_df.withColumn(
        "ocr", run_model(when(has_image(), col("image")), load_engine)
    )
    status = (
        when(~has_image(), "no_image")
        .when(isnotnull("ocr.error"), "unreadable")
        .when(is_blank("ocr.output"), "blank")
        .otherwise("read")
    )
    ocr_cols = {
        "status": status,
        "ocr_text": col("ocr.output"),
        "error": col("ocr.error"),
    }
    return ocr_df.withColumns(ocr_cols).drop("image", "ocr")


def save_ocr_texts(
    images_df: DataFrame, load_engine: ModelLoader, out_dir: str
) -> DataFrame:
    """Run OCR once over all images and write the results partitioned by status."""
    ocr_df, observation = observe_counts(
        recognise_images(images_df, load_engine), read=count_if(col("status") == "read")
    )
    saved_df = write_table(ocr_df, out_dir, "ocr_texts", apart_by="status")
    total = observation.get["rows"]
    read_count = observation.get["read"]
    write_metrics(
        images_df.sparkSession,
        out_dir,
        "ocr_texts",
        images=total,
        read=read_count,
        set_aside=total - read_count,
    )
    return saved_df


def recognise_files(
    listing_df: DataFrame, load_engine: ModelLoader, out_dir: str
) -> DataFrame:
    """Convert a file listing with a ``bytes`` column to ``scan_files``, running OCR on input files only.

    Unreadable files are quarantined in ``ocr_texts``.
    """
    files_df = classify_files(listing_df)
    ocr_df = save_ocr_texts(
        files_df.filter(is_input()).withColumnRenamed("bytes", "image"),
        load_engine,
        out_dir,
    )
    scans_df = ocr_df.filter(isnotnull("ocr_text")).unionByName(
        files_df.filter(~is_input()), allowMissingColumns=True
    )
    is_pdf = col("kind") == "store_pdf"
    blocks = transform(
        split("ocr_text", "\n"), lambda line: struct(lit("LINE"), lit(None), line)
    )
    ocr_cols = {
        "ocr_text": when(~is_pdf, col("ocr_text")),
        "ocr_blocks": when(is_pdf, blocks),
    }
    return cast_to_schema(scans_df.withColumns(ocr_cols), SCHEMAS["scan_files"])


def blocks_to_text(blocks: Column | str) -> Column:
    """Concatenate the LINE blocks of a PDF's OCR result in reading order, ending each with a newline."""
    lines = transform(
        blocks,
        lambda block: when(
            block["block_type"] == "LINE", concat(block["text"], lit("\n"))
        ),
    )
    return array_join(lines, "")


def select_input_texts(files_df: DataFrame) -> DataFrame:
    """Deduplicate classified input files by output name and return their OCR text as ``invoice_text``."""
    text = when(col("kind") == "store_pdf", blocks_to_text("ocr_blocks")).otherwise(
        col("ocr_text")
    )
    return deduplicate_inputs(
        files_df, "modified_at", null_as_empty(text).alias("invoice_text")
    )


def generate_raw_texts(
    files_df: DataFrame, load_model: ModelLoader | None = None
) -> DataFrame:
    """Return the rows of :func:`select_input_texts` with the model's response as ``raw_text``.

    Without a model, ``raw_text`` is the prompt itself. If inference fails, it is null and ``error`` is set.
    Inputs are deduplicated first to avoid running inference on rows that would be overwritten.
    """
    scans_df = select_input_texts(files_df)
    prompt = format_string(EXTRACTION_PROMPT, "invoice_text")
    if load_model is None:
        return scans_df.withColumns(
            {"raw_text": prompt, "error": lit(None).cast("string")}
        )
    responses_df = prevent_aqe_coalescing(scans_df).withColumn(
        "answer", run_model(prompt, load_model)
    )
    return responses_df.select(
        *scans_df.columns, col("answer.output").alias("raw_text"), "answer.error"
    )


def save_raw_texts(
    scan_files_df: DataFrame, out_dir: str, load_model: ModelLoader | None = None
) -> DataFrame:
    """Write :func:`read_scans` as JSON records to ``raw_texts.json`` and return them as stored."""
    spark = scan_files_df.sparkSession
    path = f"{out_dir}/raw_texts.json"
    files_df = classify_files(scan_files_df)
    counts_df = files_df.agg(count_if(is_input()), count_if(col("kind") == "local_pdf"))
    texts_df, observation = observe_counts(
        generate_raw_texts(files_df, load_model), failed=count_if(isnull("raw_text"))
    )
    (input_count, local_pdf_count), _ = run_concurrently(
        spark, counts_df.first, lambda: write_json_lines(texts_df, path)
    )

    if local_pdf_count:
        log.warning(
            "%d local PDFs were skipped: PDFs are read only from the object store",
            local_pdf_count,
        )
    metrics = {
        "found": input_count,
        "skipped_local_pdfs": local_pdf_count,
        "saved": observation.get["rows"],
        "failed": observation.get["failed"],
    }
    write_metrics(spark, out_dir, "raw_texts", **metrics)
    return read_json_lines(spark, path, texts_df.schema)
