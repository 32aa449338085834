"""Stages on odd rows: repeated and missing ids, clashing names. All texts are made up for the tests."""

import pytest

from daybook.llm import exact_dedup, html_text, mixing, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, _toxicity long, _copies long, row long, kept boolean, text_key long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "a", 1, 2, 3, None, 4) for i, text in rows], SCHEMA)


def texts_of(frame):
    return sorted((r.text or "").strip() for r in frame.collect())


SHARED = "the same words stand here in every copy"
# Every id holds the shared text and one of its own; some copies have no id at all.
REPEATED_IDS = [(i, t) for i in range(8) for t in (SHARED, f"{chr(97 + i) * 9} {chr(98 + i) * 7} own text {i * 7919} {chr(99 + i) * 5}")]
WITHOUT_ID = [(None, SHARED), (None, SHARED + " "), (None, "alone and without an id"), (None, None), (None, "")]


@pytest.mark.parametrize("stage", [exact_dedup.without_copies, simhash.without_near_copies])
def test_dedup_loses_no_text_and_keeps_no_copy(spark, stage):
    kept = stage(table(spark, REPEATED_IDS + WITHOUT_ID + REPEATED_IDS[:3]))
    expected = sorted({t for _, t in REPEATED_IDS} | {"alone and without an id", ""})
    assert texts_of(kept) == expected
    assert kept.columns == table(spark, []).columns
    assert texts_of(stage(table(spark, [(None, "only"), (None, "only")]))) == ["only"]
    assert stage(table(spark, [])).count() == 0


def test_equal_texts_are_one_group_when_ids_repeat(spark):
    found = exact_dedup.find_copies(table(spark, REPEATED_IDS)).collect()
    assert sorted(r.group_size for r in found) == [1] * 8 + [8] * 8


def test_stages_keep_columns_with_any_name(spark):
    documents = table(spark, REPEATED_IDS)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    for kept in (toxicity.without_toxic(documents, labels), mixing.mixed_documents(documents)):
        assert kept.columns == documents.columns and {tuple(r)[3:6] for r in kept.collect()} <= {(1, 2, 3)}


def test_a_line_of_other_blanks_repeats_like_any_line():
    lines = quality.described_lines("a b\n\xa0\n\xa0\n\n \t\n\xa0")
    assert lines[2] == 2 and len(lines[0]) == 4


MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>All news</a></li><li><a href=/c>Contact</a></li></ul>"
FOOT = "<div><a href=/p>Privacy policy</a></div><div><a href=/t>Terms of use</a></div>"


def test_pages_without_an_article_keep_short_blocks():
    tree, long = html_text.trained_tree(), "Some more words in a longer paragraph. " * 6
    page = f"{MENU}<h1>Does it float?</h1><p>A short first paragraph.</p><p>It does.</p><p>{long}</p><ul><li>Wood</li><li>Cork</li></ul>{FOOT}"
    assert html_text.main_text(page, tree) == f"Does it float? A short first paragraph. It does. {long.strip()} Wood Cork"
    linked = f"{MENU}<main><p>{long}</p><p>See <a href=/i>the long list of all known islands</a> too.</p></main>{FOOT}"
    assert html_text.main_text(linked, tree) == f"{long.strip()} See the long list of all known islands too."


def test_neighbours_and_links_decide():
    tree = html_text.trained_tree()

    def kept(*blocks):
        return [html_text.classify(tree, row) for row in html_text.block_features(blocks).tolist()]

    assert kept((0, 5, 5), (0, 3, 0), (0, 5, 5))[1] == 0  # a label between links
    assert kept((0, 30, 0), (0, 3, 0), (0, 40, 1))[1] == 1  # the same words between paragraphs
    assert kept((0, 30, 0), (0, 9, 9), (0, 40, 1))[1] == 0
