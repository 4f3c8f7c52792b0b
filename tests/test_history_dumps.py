"""MediaWiki XML exports, made up for the tests, are read revision by revision however they are split."""

from __future__ import annotations

import bz2
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from editcorpus.sources.dumps import scan_history_dump

HEAD = '<?xml version="1.0" encoding="utf-8"?>\n<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.11/" version="0.11" xml:lang="en">\n  <siteinfo><sitename>Test</sitename></siteinfo>\n'


def revision(rev_id: int, text: str, more: str = "") -> str:
    text = escape(text).replace("\r", "&#13;")
    return (
        f"<revision>\n<id>{rev_id}</id>\n<parentid>{rev_id - 1}</parentid><timestamp>2020-01-01T00:00:{rev_id % 60:02}Z</timestamp>"
        f'<contributor><username>A</username><id>77</id></contributor>{more}<text bytes="1" xml:space="preserve">{text}</text><sha1>x</sha1></revision>'
    )


def page(page_id: int, revisions: list[str]) -> str:
    return f"<page>\n<title>Page {page_id} &amp; co</title><ns>0</ns><id>{page_id}</id><redirect title='x' />{''.join(revisions)}\n</page>\n"


@pytest.fixture
def small_splits(spark):
    own = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", own)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_one_page_is_read_by_many_tasks(spark, tmp_path, small_splits):
    texts = {i: f" line {i}\r\n<b>&amp;\t水\n" * (i % 9) for i in range(1, 400)}
    pages = [page(5, [revision(i, texts[i]) for i in range(1, 3)]), page(6, []), page(7, [revision(i, texts[i]) for i in range(3, 400)])]
    (tmp_path / "a.xml").write_text(f"{HEAD}{''.join(pages)}</mediawiki>\n", newline="")
    (tmp_path / "b.xml.bz2").write_bytes(bz2.compress(f"{HEAD}{page(8, [revision(900, 'zipped')])}</mediawiki>".encode()))
    (tmp_path / "c.xml").write_text(f"{HEAD}</mediawiki>")
    got = scan_history_dump(spark, str(tmp_path))
    rows = {r.rev_id: r for r in got.collect()}
    assert len(rows) == got.count() == 400
    for i, text in texts.items():
        page_id = 5 if i < 3 else 7
        assert tuple(rows[i]) == (i, page_id, f"Page {page_id} & co", datetime(2020, 1, 1, 0, 0, i % 60), "", text)
    assert rows[900].text == "zipped" and rows[900].page_id == 8


def test_texts_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.xml").write_text(f"{HEAD}{page(1, [revision(1, 'a')])}</mediawiki>")
    own = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a dump too large to be sent to every task
    try:
        scan_history_dump(spark, str(tmp_path)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_equal_content_gives_equal_rows(spark, tmp_path):
    raw = "a <revision> tag, <revisionist/> and </page> é"
    forms = [
        revision(1, raw),
        f"<revision  x='1'\n><id>2</id><!-- <revision> --><odd><text>no</text></odd><timestamp>2020-01-01T00:00:02.5Z</timestamp><text><![CDATA[{raw}]]></text></revision>",
        revision(3, "", "<comment/>").replace("<text ", '<text deleted="deleted" '),
        revision(4, "t", '<comment deleted="deleted" />'),
        revision(5, "t", "<comment> c&#233; </comment>"),
        "<revision><id>6</id><timestamp>2020-01-01T00:00:06Z</timestamp><revisionist>x</revisionist><text/></revision>",
    ]
    (tmp_path / "a.xml").write_text(f"﻿{HEAD}{page(1, forms)}</mediawiki>")
    rows = {r.rev_id: (r.comment, r.text) for r in scan_history_dump(spark, str(tmp_path)).collect()}
    assert rows == {1: ("", raw), 2: ("", raw), 3: ("", None), 4: (None, "t"), 5: (" cé ", "t"), 6: ("", "")}


WHOLE = f"{HEAD}{page(1, [revision(1, 'a'), revision(2, 'b')])}</mediawiki>"


@pytest.mark.parametrize(
    "xml",
    [
        WHOLE[:-12], WHOLE[: WHOLE.rindex("</page>")], WHOLE[: WHOLE.rindex("b</text>")], WHOLE.replace("</sha1>", "</sha2>", 1),
        WHOLE.replace("<sha1>", "& <sha1>", 1), WHOLE + "<page/>", WHOLE.replace("</page>", ""),
    ],
)
def test_malformed_and_cut_off_files_fail(spark, tmp_path, xml):
    (tmp_path / "a.xml").write_text(xml)
    with pytest.raises(Exception, match="malformed|cut off"):
        scan_history_dump(spark, str(tmp_path)).collect()
