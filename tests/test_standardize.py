"""Name standardisation: worked examples of each rule, and difflib's own matches."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from table_helpers import rows_of, tables

from admitlake.functions.text import strip_ws, titlecase_ascii, titlecase_cased
from admitlake.operators import standardize as S
from admitlake.plans import naming as N
from admitlake.sources.envelope import upload_rows, upload_rows_and_elements
from admitlake.sources.tables import read_table

TEXT = st.text(alphabet="abcXYZ éÉüÜñøÇαΓ'-/(),.0123\t  ", max_size=30)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_titlecase_cased_is_python_title(spark, values):
    assert _apply(spark, titlecase_cased, values) == [v.title() for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_titlecase_ascii_and_strip(spark, values):
    import re

    def ascii_rule(s):
        return re.sub(r"[A-Za-z]+('[A-Za-z]+)?", lambda w: w.group(0).capitalize(), s)

    assert _apply(spark, titlecase_ascii, values) == [ascii_rule(v) for v in values]
    assert _apply(spark, strip_ws, values) == [v.strip() for v in values]


def test_titlecase_examples(spark):
    got = _apply(spark, titlecase_ascii, ["bio-tech/AI king's (mba)", "résumé", "don't's"])
    assert got == ["Bio-Tech/Ai King's (Mba)", "RéSumé", "Don't'S"]
    assert _apply(spark, S.titlecase_names, ["king's", "McGill", "3d", "UNIVERSITY OF X", "université"]) == [
        "King'S", "Mcgill", "3D", "University of X", "Université"]


def test_split_program_university(spark):
    expected = {
        "Physics @ ubc": ("Physics", "University of British Columbia"),
        "Law at u.b.c": ("Law", "University of British Columbia"),
        "information studies, McG": ("Information Studies", "Mcgill University"),
        "Art": ("Art", "Unknown"),
    }
    split = S.split_program_university(F.col("v"))
    rows = spark.createDataFrame([(t,) for t in expected], "v string").select("v", split["program"], split["university"]).collect()
    assert {v: (program, university) for v, program, university in rows} == expected


@pytest.fixture(scope="module")
def vocab_lists(spark):
    v = N.vocabulary(spark, tables("sf0.01")).collect()
    return ([r.name for r in v if r.vocab == "program"], [r.name for r in v if r.vocab == "university"])


def test_match_fuzzy_equals_difflib(spark, vocab_lists):
    import difflib

    programs, universities = vocab_lists
    got = {(r.kind, r.name): r.match for r in N.match_fuzzy_job(spark, tables("sf0.01")).collect()}
    assert got
    for (kind, name), match in got.items():
        vocab, cutoff = (programs, 0.84) if kind == "program" else (universities, 0.86)
        expected = difflib.get_close_matches(name, vocab, n=1, cutoff=cutoff)
        assert match == (expected[0] if expected else None), (kind, name)


@pytest.mark.parametrize("shared_bytes", [0, 1 << 20])
def test_fuzzy_tie_goes_to_greater_candidate_and_cutoff_is_inclusive(spark, shared_bytes):
    vocab = spark.createDataFrame(
        [("university", "abcd"), ("university", "abce"), ("university", "zzzzzzz")], "vocab string, name string"
    )
    names = spark.createDataFrame([("university", "abcx"), ("university", "q")], "kind string, name string")
    got = {r.name: (r.match, r.score) for r in S.match_fuzzy(names, vocab, {"university": 0.75}, shared_bytes=shared_bytes).collect()}
    assert got["abcx"] == ("abce", 0.75)
    assert got["q"] == (None, None)


def test_joined_vocabulary_gives_the_same_matches_as_a_shared_one(spark):
    vocab = N.vocabulary(spark, tables("odd"))
    names = N.match_exact_job(spark, tables("odd")).where("NOT matched").select("kind", "name")
    shared, joined = (rows_of(S.match_fuzzy(names, vocab, shared_bytes=b)) for b in (1 << 30, 0))
    assert shared == joined and any(match for _, _, match, _ in shared)


def test_parse_model_reply_cases(spark):
    # Replies made up for the test, with the program, university and whether the text's own split is used.
    cases = [
        ('Sure! {"standardized_program": " Physics ", "standardized_university": "MIT"} done', "x", ("Physics", "MIT", False)),
        ('{"standardized_program": "Law"}', "x", ("Law", "", False)),
        ('{"standardized_program": null, "standardized_university": "A"}', "x", ("None", "A", False)),
        ('{"standardized_program": "A", "standardized_program": "B", "standardized_university": "C"}', "x", ("B", "C", False)),
        ("no json here", "Math at ubc", ("Math", "University of British Columbia", True)),
        (None, "Bio", ("Bio", "Unknown", True)),
        ('{"standardized_program": "A", "standardized_university": "B"', "Art, McG", ("Art", "Mcgill University", True)),
        ("{'standardized_program': 'X'}", "Art, McG", ("Art", "Mcgill University", True)),
        ('{"standardized_program": "A\tB"}', "Art, McG", ("Art", "Mcgill University", True)),
        ("[1, 2]", "Art, McG", ("Art", "Mcgill University", True)),
    ]
    df = spark.createDataFrame([(i, t, r) for i, (r, t, _) in enumerate(cases)], "reply_id long, program_text string, reply string")
    got = {r.reply_id: (r.program, r.university, r.fell_back) for r in S.parse_model_replies(df).collect()}
    for i, (reply, _, expected) in enumerate(cases):
        assert got[i] == expected, reply


def test_uploads_that_are_not_valid_json_give_no_rows(spark):
    # Bodies made up for the test, with the programs of the rows they hold.
    bodies = {
        '[{"program": "a"}, {"program": "b"}]': ["a", "b"],
        '{"rows": [{"program": "c"}], "other": 1}': ["c"],
        '[{"program": "a"}] trailing': [],
        '{"rows": [{"program": "a"}]} {"z": 1}': [],
        "[{'program': 'a'}]": [],
        '[{"program": "a"}': [],
        r'["{\"program\": \"text\"}", 3, null, {"program": "d"}]': ["d"],
        '{"data": [{"program": "a"}]}': [],
        r'["{\"program\": \"text\"}", {"program": "e", "program": "f"}]': ["f"],
        '[{"program": "a", "gpa": NaN}]': [],
        '{"rows": {"program": "a"}}': [],
        "[[" * 50_000: [],
        r'[{"program": "half \ud83d", "x": 1}, {"program": 3}]': ["half ?", "3"],
    }
    df = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    got = {i: [] for i in range(len(bodies))}
    for r in upload_rows(df).orderBy("payload_id", "pos").collect():
        got[r.payload_id].append(r.program)
    assert list(got.values()) == list(bodies.values())


def test_upload_fields_and_their_own_text(spark):
    # Rows made up for the test: second spellings, nulls, other values and keys that are not known.
    body = '[1, {"gpa": null, "GPA": "3.5", "Degree": "PhD", "Program": "no", "US/International": "A", "term": [1, "é"], "extra": {"z": 1.50}}]'
    row = upload_rows_and_elements(spark.createDataFrame([(7, body)], "payload_id long, body string")).first()
    assert row.asDict() == {
        "payload_id": 7, "pos": 1, "program": None, "comments": None, "date_added": None, "url": None, "status": None,
        "term": '[1,"é"]', "us_international": "A", "gpa": "3.5", "degree": "PhD", "university": None, "element": row.element}
    assert json.loads(row.element) == json.loads(body)[1]


def test_scan_vocabulary(spark):
    for name in ("canon_programs", "canon_universities"):
        lines = read_table(spark, tables("sf0.01"), name).collect()
        expected = {r.name.strip() for r in lines if r.name is not None and r.name.strip()}
        kind = "program" if name == "canon_programs" else "university"
        got = [r.name for r in N.vocabulary(spark, tables("sf0.01")).where(F.col("vocab") == kind).collect()]
        assert sorted(got) == sorted(expected)


def test_abbreviations_and_fixes(spark):
    names = ["mcg", "McG.", "MCGILL", "McGill University", "u.b.c.", "ubc.", "u.bc", "UBC Okanagan", "uoft", "UofT!"]
    assert _apply(spark, lambda c: S.expand_abbreviations(c), names) == [
        "McGill University", "McGill University", "McGill University", "McGill University",
        "University of British Columbia", "University of British Columbia", "University of British Columbia",
        "UBC Okanagan", "University of Toronto", "UofT!"]


def test_missing_vocabulary_gives_no_rows(spark, scratch):
    from admitlake.sources.vocabulary import read_vocabulary_lines, scan_vocabulary

    missing = read_vocabulary_lines(spark, f"{scratch}/absent.parquet")
    assert missing is None
    programs = spark.createDataFrame([(1, "  Physics "), (2, "Physics"), (3, "\t"), (4, "physics")], "line_no int, name string")
    got = sorted(tuple(r) for r in scan_vocabulary(programs, missing).collect())
    assert got == [("program", "Physics"), ("program", "physics")]


def test_fuzzy_match_with_empty_vocabulary(spark):
    vocab = spark.createDataFrame([], "vocab string, name string")
    names = spark.createDataFrame([("program", "Physics"), ("university", "Uni")], "kind string, name string")
    got = sorted(tuple(r) for r in S.match_fuzzy(names, vocab).collect())
    assert got == [("program", "Physics", None, None), ("university", "Uni", None, None)]


def test_name_mapping_is_reused_and_keyed_by_vocabulary(spark, scratch):
    vocab = spark.createDataFrame([("program", "Physics"), ("university", "Example University")], "vocab string, name string")
    keys = spark.createDataFrame([("program", "Physic"), ("university", "Example Universty")], "kind string, key string")
    mapping = S.NameMapping(spark, vocab, f"{scratch}/m")
    first = sorted(tuple(r) for r in mapping.resolve(keys).select("kind", "key", "normalized", "match_kind").collect())
    assert first == [("program", "Physic", "Physics", "fuzzy"), ("university", "Example Universty", "Example University", "fuzzy")]
    again = S.NameMapping(spark, vocab, f"{scratch}/m")
    assert again.path == mapping.path
    assert again.resolve(keys).count() == 2
    assert spark.read.parquet(mapping.path).count() == 2
    other = S.NameMapping(spark, vocab.where("vocab = 'program'"), f"{scratch}/m")
    assert other.path != mapping.path


def test_similar_candidates_hold_every_match_among_few_pairs(spark):
    """Names made up for the test, each with changed, lost and added letters."""
    import difflib
    import random

    draw = random.Random(8)
    words = ["Applied", "Physics", "Arts", "Science", "of", "Law", "Ökologie", "and", "banana", "Data", "Policy"]
    names = {" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 4]))) for _ in range(150)} | {"a", "ab", "abc", "aaaa", "aaaaa"}
    changed = set()
    for name in sorted(names):
        letters = list(name)
        for _ in range(draw.choice([0, 1, 2, 4])):
            letters[draw.randrange(len(letters))] = draw.choice(["", "x", "aa", " "])
        changed.add("".join(letters))
    changed.discard("")
    sides = [spark.createDataFrame([("program", t) for t in sorted(side)], "kind string, text string") for side in (changed, names)]
    found = {(r["name"], r["candidate"]) for r in S.similar_candidates(*sides).collect()}
    matches = {(n, c) for n in changed for c in names if difflib.SequenceMatcher(None, c, n).ratio() >= S.PROGRAM_CUTOFF}
    assert matches <= found and len(matches) > 100
    similar_length = sum(2 * min(len(n), len(c)) >= S.PROGRAM_CUTOFF * (len(n) + len(c)) for n in changed for c in names)
    assert len(found) < similar_length / 3
