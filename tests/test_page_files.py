"""Test charset detection and ingestion of saved page files. All files, including corrupt ones, are synthetic."""

import codecs

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from quotesieve.sources.page_files import REQUEST_SCHEMA, decode_page, read_page_files
from tests.support.builders import flow_page
from tests.support.tables import create_df, collect_tuples

EUC_KR_META_TAG = '<meta charset="euc-kr">'


@pytest.mark.parametrize(
    ("head", "charset"),
    [
        ("", "utf-8"),
        (EUC_KR_META_TAG, "cp949"),
        ("<META CHARSET = ' EUC-KR '/>", "cp949"),
        ("<meta charset=ks_c_5601-1987>", "cp949"),
        (
            '<meta content="text/html; charset=EUC-KR" http-equiv="Content-Type">',
            "cp949",
        ),
        (f"<meta name=viewport><p>{'x' * 5000}{EUC_KR_META_TAG}", "cp949"),
        (f"<meta charset=unheard-of>{EUC_KR_META_TAG}", "cp949"),
        (f"<meta charset=UTF-8>{EUC_KR_META_TAG}", "utf-8"),
        ('<meta name="note" content="charset=euc-kr">', "utf-8"),
        (
            f"<!-- {EUC_KR_META_TAG} --><script>'{EUC_KR_META_TAG}'</script><p title='{EUC_KR_META_TAG}'><metadata charset=euc-kr>",
            "utf-8",
        ),
    ],
)
def test_first_valid_meta_tag_determines_charset(head, charset):
    html = f"{head}<p>똠방 전자"
    assert decode_page(html.encode(charset)) == {
        "file_status": "ok",
        "charset": charset,
        "html": html,
    }


@pytest.mark.parametrize("charset", ["utf-8", "utf-16-le", "utf-16-be"])
def test_bom_overrides_meta_tag_and_is_stripped(charset):
    decoded = decode_page(f"\N{BYTE ORDER MARK}{EUC_KR_META_TAG}똠".encode(charset))
    assert decoded == {
        "file_status": "ok",
        "charset": charset,
        "html": f"{EUC_KR_META_TAG}똠",
    }


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("전자".encode("cp949"), "not utf-8 at byte 0"),
        (EUC_KR_META_TAG.encode() + b"\xff", "not cp949 at byte 23"),
        (codecs.BOM_UTF8 + b"a\xff", "not utf-8 at byte 4"),
    ],
)
def test_decode_error_is_reported_without_charset_fallback(content, problem):
    assert decode_page(content)["problem"].startswith(problem)


@pytest.mark.usefixtures("side_by_side")
def test_reads_subdirectories_and_raises_on_missing_root(spark, tmp_path):
    requests_df = create_df(spark, REQUEST_SCHEMA, [flow_page("1", None, run_id=7)])
    (tmp_path / "run 7").mkdir()
    (tmp_path / "run 7" / "page").write_text("body")
    pages_df = read_page_files(
        requests_df, str(tmp_path), file_name=expr("'run ' || run_id || '/page'")
    )
    assert collect_tuples(pages_df, "html") == [("body",)]
    with pytest.raises(FileNotFoundError):
        read_page_files(requests_df, str(tmp_path / "mistyped"))
