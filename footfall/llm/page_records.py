"""Convert web pages to WARC records, deduplicating identical payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import text_or_empty
from footfall.operators.skew import with_group_totals
from footfall.scratch import materialize

MIN_REVISIT_BYTES = 1000

# The WARC 1.1 profile URI for a revisit record whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per (`page_id`, `url`, `html`) row, as input for `warc.to_chunks`.

    Among identical payloads of at least `min_revisit_bytes`, the page with the largest id becomes the response record
    and the others become revisit records that refer to it. Smaller payloads are always responses. A null `html` is
    treated as an empty payload, and a null `url` is written as `about:blank`. Rows with the same page id, including
    null, get the same record id.
    """
    payload = text_or_empty("html").cast("binary")
    dedup_key = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), dedup_key.alias("content")
    )
    rows = with_group_totals(rows, "content", ["page_id"], newest=(F.max, "page_id"))

    is_revisit = F.isnotnull("content") & ~F.equal_null("page_id", "newest")
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Refers-To": F.when(is_revisit, _format_record_id("newest")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return rows.select(
        _format_record_id("page_id").alias("record_id"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat_ws("", F.lit(http_head_prefix), F.length("payload"), F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Index the output of `warc.read_archives`: one row per record, with the size and SHA-1 of the payload as read.

    Returns `record_id`, `record_type`, `url`, `refers_to`, `chunks`, `payload_bytes` and `payload_digest`. Revisit
    records take the last two from the referenced record; both are null if that record is missing from `chunks`.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Target-URI"].alias("url"),
            headers["WARC-Refers-To"].alias("refers_to"),
            (F.col("chunk_no") + 1).alias("chunks"),
            F.struct(
                "payload_bytes", F.col("sha1_so_far").alias("payload_digest")
            ).alias("payload"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.filter(~is_revisit)
    payload_lookup = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload").alias("payload")
    )
    # Materialize first so adaptive query execution can split the skewed partition when a payload has many revisits.
    revisits = (
        records.filter(is_revisit)
        .drop("payload")
        .join(materialize(payload_lookup), "refers_to", "left")
    )
    return non_revisits.unionByName(revisits).select(*records.columns[:-1], "payload.*")


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `build_page_records`. Return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:footfall:page:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _format_record_id(page_id: str) -> Column:
    return F.concat_ws("", F.lit("<urn:footfall:page:"), page_id, F.lit(">"))
