"""Made-up documents for the tests of the corpus operators."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo xu za che dri flo gru".split()


def words(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(count)]


def prose(count, seed):
    """Text of ``count`` made-up words in lines of about ten."""
    text = words(count, seed)
    return "\n".join(" ".join(text[i : i + 10]).capitalize() + "." for i in range(0, count, 10))


def documents(spark, texts, sources=("a", "b")):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def collected(frame):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in frame.collect()), key=str)
