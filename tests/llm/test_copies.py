import hashlib
import random

from text_rows import documents, odd_documents

from sqlmarker.llm.exact_dedup import find_copies, without_copies
from sqlmarker.llm.near_dedup import find_near_copies, shingles, similarity, without_near_copies
from sqlmarker.llm.span_dedup import remove_repeats, sentences


def words(seed, count):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


def test_equal_texts_share_a_name_whatever_their_length(spark):
    """Blocks of three characters make several steps of naming out of short texts."""
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab", k=draw.choice([0, 1, 3, 7, 12, 13]))) for _ in range(150)] + [None, "ab" * 40, "ab" * 40, "ab" * 41]
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text or "", []).append(doc_id)
    expected = {
        doc_id: (max(own), len(own), doc_id == max(own), hashlib.sha256(text.encode()).hexdigest())
        for text, own in groups.items()
        for doc_id in own
    }
    found = find_copies(documents(spark, list(enumerate(texts))), block_chars=3).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected and len(found) == len(texts)


def test_exact_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = find_copies(docs).collect()
    assert len(found) == len(docs.select("doc_id", "text").distinct().collect())
    by_id = {row.doc_id: row for row in found if row.doc_id is not None}
    assert by_id[0].keep_id == 1 and by_id[0].group_size == 3 and not by_id[0].kept  # null, empty, and a null id
    kept = without_copies(docs).collect()
    assert len(kept) == len({row.text or "" for row in docs.collect()})
    assert without_copies(docs).columns == docs.columns
    assert find_copies(documents(spark, [])).collect() == []


def test_columns_with_any_name_stay(spark):
    docs = documents(spark, [(1, "same"), (2, "same"), (3, "other")]).selectExpr("*", "'mine' AS sha", "'mine' AS _sha")
    kept = without_copies(docs)
    assert kept.columns == docs.columns and {(row.doc_id, row.sha, row._sha) for row in kept.collect()} == {(2, "mine", "mine"), (3, "mine", "mine")}


def test_similarity_is_the_jaccard_index_of_distinct_shingles():
    one = words(1, 60)
    other = one[:50] + words(2, 10)
    common = 46  # shingles of the first 50 words
    assert abs(similarity(shingles(" ".join(one)), shingles(" ".join(other))) - common / (2 * 56 - common)) < 1e-9


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rows, groups = [], []
    for group in range(12):
        base = words(group, 200)
        for copy in range(1 if group % 3 == 0 else 2 + group * 3):
            text = list(base)
            text[(copy * 17) % 200] = f"changed{copy}"
            rows.append((len(rows), " ".join(text)))
            groups.append(group)
    rows += [(900, None), (901, ""), (902, "two words"), (903, "Two  words"), (904, "other words"), (None, "no id"), rows[0]]
    groups = dict(enumerate(groups)) | {900: "a", 901: "b", 902: "c", 903: "c", 904: "d"}
    docs = documents(spark, rows)
    found = find_near_copies(docs).collect()
    by_id = {row.doc_id: row for row in found if row.doc_id is not None}
    assert by_id.keys() == groups.keys()
    for doc_id, row in by_id.items():
        same = [other for other, group in groups.items() if group == groups[doc_id]]
        assert (row.group_id, row.group_size, row.kept) == (min(same), len(same), doc_id == min(same))
    assert {row.doc_id for row in without_near_copies(docs).collect()} == {None} | {row.group_id for row in by_id.values()}
    assert find_near_copies(documents(spark, [])).collect() == []


def test_near_copies_are_those_that_comparing_all_pairs_finds(spark):
    """Copies of copies with few or many changes, in texts of unlike lengths that may repeat themselves."""
    draw, texts = random.Random(9), []
    for family in range(6):
        base = words(family, 60 + 30 * family) * (1 + family % 2)
        texts.append(base)
        for _ in range(45):
            copy = list(draw.choice([base, texts[-1]]))
            for _ in range(draw.choice([0, 1, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "other", f"own{draw.random()}"])
            texts.append(copy[draw.choice([0, 0, 6]) :])
    texts = [" ".join(text) for text in texts]
    weighed, group = [shingles(text) for text in texts], list(range(len(texts)))
    for i, one in enumerate(weighed):
        for j in range(i):
            if group[i] != group[j] and similarity(one, weighed[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if own == high else own for own in group]
    found = {row.doc_id: row.group_id for row in find_near_copies(documents(spark, list(enumerate(texts)))).collect()}
    assert 10 < len(set(group)) < len(texts) - 50
    assert found == dict(enumerate(group))


def test_near_copies_among_many_texts_on_one_template(spark):
    """All share a template, at a similarity below 0.8; only texts with the same ending come above it."""
    template = words(50, 220)
    text = lambda own, ending: " ".join(template + words(f"ending {ending}", 10) + words(f"own {own}", 27))
    endings = [i if i < 40 else i - 40 if i < 80 else i for i in range(600)]
    texts = [text(i, ending) for i, ending in enumerate(endings)]
    assert similarity(shingles(texts[0]), shingles(texts[40])) >= 0.8 > similarity(shingles(texts[0]), shingles(texts[1])) > 0.7
    draw = random.Random(5)
    ids = draw.sample(range(10_000), len(texts))
    found = {row.doc_id: row.group_id for row in find_near_copies(documents(spark, zip(ids, texts, strict=True))).collect()}
    assert found == {doc_id: min(other for other, same in zip(ids, endings, strict=True) if same == ending) for doc_id, ending in zip(ids, endings, strict=True)}


def test_repeated_passages_stay_only_in_the_first_document(spark):
    sentence = lambda seed, count: " ".join(words(seed, count)).capitalize() + ". "
    passage = "".join(sentence(seed, 12) for seed in range(5))
    texts = {
        1: sentence(10, 9) + passage + sentence(11, 9),
        2: passage,
        3: sentence(12, 30) + passage.replace(" ", "  ") + "End of three.",
        4: sentence(13, 40),
        5: "Short one. " * 2,
        6: "Short one. " * 2,
        7: sentence(14, 60) + "\n" + sentence(14, 60),
        8: None,
        9: "",
    }
    found = {row.doc_id: row for row in remove_repeats(documents(spark, [*texts.items(), (None, passage)])).collect()}
    same = {1, 4, 5, 6}
    assert all(found[doc_id].text == texts[doc_id] and found[doc_id].n_removed == 0 for doc_id in same)
    assert found[2].text == "" and found[3].text == sentence(12, 30) + "End of three."
    assert found[7].text.strip() == sentence(14, 60).strip()
    assert found[8].text == found[9].text == "" and found[None].text == passage
    assert remove_repeats(documents(spark, [])).collect() == []


def test_a_passage_with_two_whole_sentences_is_found(spark):
    """It begins and ends inside sentences; a short sentence at the end of another passage goes, too."""
    sentence = lambda seed, count: " ".join(words(seed, count)) + ". "
    whole = sentence(31, 20) + sentence(32, 20)
    shared = " ".join(words(30, 12)) + ". " + whole + " ".join(words(33, 18))
    ending = sentence(34, 20) + sentence(35, 20) + sentence(36, 3)
    texts = {1: f"one {shared} one. {ending}First.", 2: f"two {shared} two. {ending}Second."}
    found = {row.doc_id: row.text for row in remove_repeats(documents(spark, texts.items())).collect()}
    assert found[1] == texts[1]
    assert found[2] == texts[2].replace(whole, "").replace(ending, "")


def test_a_passage_without_full_stops_is_found_behind_other_words(spark):
    passage = " ".join(words(20, 120))
    texts = {1: f"{' '.join(words(21, 33))} {passage} {' '.join(words(22, 7))}", 2: f"{' '.join(words(23, 50))} {passage}"}
    found = {row.doc_id: row.text for row in remove_repeats(documents(spark, texts.items())).collect()}
    assert found[1] == texts[1] and found[2].startswith(" ".join(words(23, 50)))
    assert len(found[2].split()) < 50 + 50


def test_sentences_make_up_the_text():
    for text in ["", "a", "A b. C d!? e\n\n f. ", "..", "\n", "x " * 100 + ". y"]:
        assert "".join(part for part, _ in sentences(text)) == text
