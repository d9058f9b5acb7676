from corpus import SCHEMA, odd_texts, prose, table

from follownet.llm.leaks import find_leaks, without_leaks

ITEMS = [(7, prose(1000, 40)), (8, prose(1001, 15)), (9, "three short words"), (10, None), (11, ""), (12, prose(1000, 40))]


def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def leaks(spark, texts, **options):
    found = find_leaks(table(spark, texts), items(spark), **options).orderBy("doc_id").collect()
    return [[(m.item, round(m.similarity, 3)) for m in r["_leaks"]] for r in found]


def shingles(text):
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def test_copies_are_found_and_clean_documents_left_alone(spark):
    near = ITEMS[0][1].split()
    near[0] = "other"  # changes one of 36 shingles
    texts = [
        f"{prose(1)} {ITEMS[0][1]} {prose(2)}", prose(3) + ITEMS[1][1].upper(), "so, Three SHORT words!", f"{prose(4)} {' '.join(near)}",
        " ".join(ITEMS[0][1].split()[:20]), *odd_texts(),
    ]
    found = leaks(spark, texts)
    assert found[0] == [(7, 1.0), (12, 1.0)] and found[2] == [(9, 1.0)]
    assert found[3] == [(7, round(35 / 37, 3)), (12, round(35 / 37, 3))]
    assert found[4] == [] and not any(found[5:])
    assert leaks(spark, texts, items_per_pass=2)[0] == found[0]


def test_documents_shorter_than_the_item_are_compared_whole(spark):
    words = ITEMS[0][1].split()
    texts = [" ".join(part) for part in (words[:-2], words[3:], words[:33], words[:32])]
    found = leaks(spark, texts)
    assert found == [[(7, round(n / 36, 3)), (12, round(n / 36, 3))] if n else [] for n in (34, 33, 29, 0)]
    assert without_leaks(table(spark, texts), items(spark)).count() == 1


def test_similarity_of_all_windows_equals_brute_force(spark):
    item = ITEMS[0][1].split()
    text = f"{prose(1)} {' '.join(item[:20] + ['new'] + item[20:])} {prose(2)}"
    own, best = set(shingles(ITEMS[0][1])), 0
    every = shingles(text)
    for i in range(len(every) - 35):
        shared = len(own & set(every[i : i + 36]))
        best = max(best, shared / (72 - shared))
    assert leaks(spark, [text]) == [[(7, round(best, 3)), (12, round(best, 3))] if best >= 0.8 else []]


def test_filter_keeps_columns_and_takes_empty_tables(spark):
    docs = table(spark, [prose(1), ITEMS[1][1]])
    kept = without_leaks(docs, items(spark))
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]
    assert without_leaks(docs, items(spark).limit(0)).count() == 2
    assert without_leaks(spark.createDataFrame([], SCHEMA), items(spark)).count() == 0
