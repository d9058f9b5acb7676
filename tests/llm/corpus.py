"""Small made-up documents for the corpus tests, with the odd rows that real tables hold."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, component_id string"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ochre prairie quarry ridge slope tundra".split()


def prose(seed, words=60):
    """Invented text of random words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def table(spark, texts):
    """Documents numbered from 0, with columns whose names could clash with an operator's own."""
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, very long, repeated and non-ASCII texts among ordinary ones."""
    long_text = "\n".join(prose(i, 40) for i in range(300))
    return [None, "", " \t\n ", prose(1), prose(1), prose(2) + " Ünïcode ÉÑ 😀", long_text, long_text + " end", "one two", "A\n\n\nb\r\n", *(prose(i) for i in range(10, 20))]
