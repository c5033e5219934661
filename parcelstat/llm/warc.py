"""Write web captures as WARC archives and assemble them from archives.

A capture is three records: the response, its request and its metadata. The last two name the
first in WARC-Concurrent-To. A payload that another capture holds already is written once;
the others are revisit records. Archives are gzip files of whole records, so a reader takes
each file in one piece, as a stream of lines.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.llm.storage import stored

END = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: Column, record_id: Column, uri: Column, content_type: str, block: Column, *more: Column) -> Column:
    """A record without the two line ends that close it. `more`: further header lines, each null or with its line end."""
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(F.lit(f"WARC/1.1{END}WARC-Type: "), kind, F.lit(f"{END}WARC-Record-ID: <urn:uuid:"), record_id, F.lit(f">{END}WARC-Date: "), date,
                    F.lit(f"{END}WARC-Target-URI: "), uri, F.lit(END), *(F.coalesce(line, F.lit("")) for line in more),
                    F.lit(f"Content-Type: {content_type}{END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_captures(pages: DataFrame, path: str, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one capture per row to the new folder `path`.

    Of equal payloads of at least `least_bytes` bytes, the one with the largest id is a
    response and the others revisit it. Rows that share that id are all responses, as are
    equal payloads that have no id at all. A null page is an empty payload. White space and
    control characters in addresses are written as %20.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    uri = F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank")), r"[\s\p{Cntrl}]", "%20")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), uri.alias("uri"), html.alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    holders = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
               .agg(F.count("*").alias("n"), F.max(F.struct("page_id", "uri")).alias("holder")).where("n > 1 and holder.page_id is not null").drop("n"), "payloads")
    rows = rows.join(holders, "digest", "left").withColumns({"id": F.expr("uuid()"), "again": F.coalesce(~F.col("page_id").eqNullSafe(F.col("holder.page_id")) & F.col("holder").isNotNull(), F.lit(False))})

    again, to_response = F.col("again"), F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("id"), F.lit(f">{END}"))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length("html").cast("string"), F.lit(END + END))
    response = _record(F.when(again, "revisit").otherwise("response"), F.col("id"), F.col("uri"), "application/http; msgtype=response",
                       F.concat(head, F.when(again, "").otherwise(F.col("html"))),
                       F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(END)),
                       F.when(again, F.concat(F.lit(f"WARC-Profile: {REVISIT}{END}WARC-Refers-To-Target-URI: "), F.col("holder.uri"), F.lit(END))))
    host = F.regexp_extract("uri", r"^[^:/]*://([^/?#]*)", 1)
    target = F.regexp_extract("uri", r"^[^:/]*://[^/?#]*([^#]*)", 1)
    request = _record(F.lit("request"), F.expr("uuid()"), F.col("uri"), "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END + END)), to_response)
    fields = F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit(""))
    metadata = _record(F.lit("metadata"), F.expr("uuid()"), F.col("uri"), "application/warc-fields", fields, to_response)
    (rows.select(F.concat_ws(END + END, request, response, metadata).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def _records(lines):
    """(headers, block) of each record in an iterator of lines without their line feeds."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        headers = {}
        for line in lines:
            if not line.rstrip(b"\r"):
                break
            name, _, value = line.partition(b":")
            headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
        length, size, block = int(headers.get("content-length", 0)), 0, []
        while size < length:
            block.append(next(lines))
            size += len(block[-1]) + 1
        yield headers, (b"\n".join(block) + b"\n")[:length]


def _http_length(head: bytes) -> int | None:
    for line in head.split(b"\r\n"):
        if line.lower().startswith(b"content-length:"):
            return int(line.split(b":")[1])
    return None


RECORD = "record_id string, type string, concurrent_to string, uri string, refers_to_uri string, payload_bytes long, payload_digest string, fields string, payload binary"


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of gzip archives, one row each.

    payload_bytes and payload_digest (hexadecimal SHA-1) are those of the full payload: a
    revisit record takes them from its headers. fields is the text of metadata records.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def make(batches):
        rows, held = [], 0
        for headers, block in _records(line for batch in batches for line in batch.column(0).to_pylist()):
            kind, payload, size, digest, fields = headers.get("warc-type"), None, None, None, None
            if kind in ("response", "revisit"):
                head, _, payload = block.partition(b"\r\n\r\n")
                if kind == "response":
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                else:
                    size, digest = _http_length(head), headers.get("warc-payload-digest", "").removeprefix("sha1:")
            elif kind == "metadata":
                fields = block.decode("utf-8", "replace")
            elif kind == "request":
                payload = block
            rows.append((headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-target-uri"),
                         headers.get("warc-refers-to-target-uri"), size, digest, fields, payload if with_payload else None))
            held += len(block)
            if len(rows) >= 5000 or held > 16 << 20:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in RECORD.split(", ")])
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary")).mapInArrow(make, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: record_id and the structs request, response and metadata.

    Records belong together by WARC-Concurrent-To. A capture without one of them has null there.
    """
    whole = F.struct(*records.columns)
    of = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), whole), ignorenulls=True)
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("record_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")))


def capture_index(found: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to (the page that holds a revisited payload)."""
    rows = found.select(F.regexp_extract("metadata.fields", r"page_id: (-?\d+)", 1).alias("page"), "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"))
    rows = rows.select(F.expr("try_cast(page as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type")
    holders = rows.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("page_id").alias("holder"))
    again = rows.where("record_type = 'revisit'").join(holders, "payload_digest", "left").select(*rows.columns, F.col("holder").alias("refers_to"))
    return rows.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(again)
