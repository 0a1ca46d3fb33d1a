"""Read and decode crawled pages saved as files in their original charset.

File paths come from the request log, and each file is read and decoded by the task that processes its request. This
avoids a directory listing, which would not scale to billions of files, and a shuffle to join bodies to requests.
"""

import codecs
import math
import re
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotesieve.sources import filesystem
from quotesieve.sources.tables import SCHEMAS
from quotesieve.sources.task_files import resolve_filesystem

REQUEST_SCHEMA = SCHEMAS["crawl_pages"].removesuffix(", html string")

# Charset labels that browsers recognize for UTF-8 and Korean. They decode all the Korean labels as CP949.
_UTF_8_LABELS = "utf-8 utf8 unicode-1-1-utf-8"
_KOREAN_LABELS = "euc-kr cseuckr korean ks_c_5601-1987 ks_c_5601-1989 ksc5601 ksc_5601 iso-ir-149 windows-949 cp949"
CHARSETS = dict.fromkeys(_UTF_8_LABELS.split(), "utf-8") | dict.fromkeys(
    _KOREAN_LABELS.split(), "cp949"
)

FILES_PER_TASK = 5_000

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_DECODED_SCHEMA = (
    f"{SCHEMAS['crawl_pages']}, file_status string, charset string, problem string"
)
_BATCH_CHARS = 4 << 20

_ATTRIBUTE_VALUE = rb""""[^"]*"?|'[^']*'?|[^\s>]*"""
# Match comments, scripts and other tags in full so that their content is not mistaken for a meta tag.
_MARKUP = re.compile(
    rb"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(script|style|textarea|title)[\s/>].*?(?:</\1|\Z)"
    rb"|(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:%b))*+)(?P<end>>?))"
    % _ATTRIBUTE_VALUE,
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(rb"([^\s/=]+)(?:\s*=\s*(%b))?" % _ATTRIBUTE_VALUE)
_CONTENT_CHARSET = re.compile(rb"""charset\s*=\s*["']?([^\s"';]+)""")


def read_page_files(
    requests_df: DataFrame,
    folder: str,
    file_name: Column | None = None,
    charsets: Mapping[str, str] = CHARSETS,
) -> DataFrame:
    """Deduplicate requests and read their files, adding ``html``, ``file_status``, ``charset`` and ``problem``.

    Each file is read from ``<folder>/<page_id>.html``, unless ``file_name`` gives another path relative to ``folder``.
    The status is ``ok``, ``no_body`` if the file is missing, or ``undecodable``, with the error in ``problem``.
    """
    spark = requests_df.sparkSession
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = filesystem.qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (arrow_fs, root), pages, n_chars = resolve_filesystem(uri), [], 0
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                with arrow_fs.open_input_file(f"{root}/{request['file_name']}") as file:
                    pages.append(request | decode_page(file.read(), charsets))
            except FileNotFoundError:
                pages.append(request | {"file_status": "no_body"})
            if (n_chars := n_chars + len(pages[-1].get("html", ""))) >= _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    file_name = expr("page_id || '.html'") if file_name is None else file_name
    files_df = requests_df.select(
        *StructType.fromDDL(REQUEST_SCHEMA).names, file_name.alias("file_name")
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(requests_df.count() / FILES_PER_TASK),
    )
    deduplicated_df = files_df.repartitionByRange(n_tasks, "page_id").dropDuplicates(
        ["page_id"]
    )
    return deduplicated_df.mapInArrow(read_partition, _DECODED_SCHEMA)


def decode_page(
    content: bytes, charsets: Mapping[str, str] = CHARSETS
) -> dict[str, str]:
    """Strictly decode a page using its BOM (which is stripped), else the first known meta charset, else UTF-8."""
    bom = next(filter(content.startswith, _BYTE_ORDER_MARKS), b"")
    declared_charsets = filter(None, map(charsets.get, _iter_meta_charsets(content)))
    charset = _BYTE_ORDER_MARKS.get(bom) or next(declared_charsets, "utf-8")
    try:
        return {
            "file_status": "ok",
            "charset": charset,
            "html": content[len(bom) :].decode(charset),
        }
    except UnicodeDecodeError as error:
        error_message = (
            f"not {charset} at byte {len(bom) + error.start}: {error.reason}"
        )
        return {"file_status": "undecodable", "problem": error_message}


def _iter_meta_charsets(content: bytes) -> Iterator[str]:
    last_meta_offset = content.lower().rfind(b"<meta")
    for tag in _MARKUP.finditer(content):
        if tag.start() > last_meta_offset:
            return
        if tag["end"] and tag["name"].lower() == b"meta":
            attrs = {
                name: value.strip(b"\"'")
                for name, value in _ATTRIBUTE.findall(tag["attributes"].lower())[::-1]
            }
            charset_match = _CONTENT_CHARSET.search(attrs.get(b"content", b""))
            if b"charset" in attrs:
                yield attrs[b"charset"].strip().decode("latin-1")
            elif charset_match and attrs.get(b"http-equiv") == b"content-type":
                yield charset_match[1].decode("latin-1")
