"""How clauses change what an insult counts, and licenses that differ in one word.

All texts and labels are made up for the tests."""

import random

from pyspark.sql import functions as F

from dimfold.llm.licenses import license_spans
from dimfold.llm.toxicity import learn_grammar, toxicity


def test_clauses_weigh_insults_and_threats(spark):
    r = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in ("amo", "elu", "iro") for c in ("sta", "ren", "lip")]
    rows = []
    for i in range(900):
        text = r.choices(words, k=25)
        if i % 4 == 0:
            text[r.randrange(25)] = r.choice(["zorkish", "grumphead"])
        rows.append((i, " ".join(text), int(i % 4 == 0), 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    grammar = learn_grammar(docs, docs.select("doc_id", "toxic"))
    said = ["zorkish", "you are zorkish", "you are not zorkish", "she said you are zorkish", "i will kill you", "to kill time", "i will not kill you", "amosta", None, ""]
    rows = spark.createDataFrame(list(enumerate(said)), "i long, t string").select("i", toxicity(F.col("t"), grammar).alias("score")).collect()
    bare, addressed, negated, reported, threat, harmless, no_threat, other, null, empty = (r.score for r in sorted(rows))
    assert addressed >= bare > 0.5 and negated < bare and reported < bare
    assert threat > 0.3 > harmless and no_threat < threat and other == null == empty < 0.3


def test_no_labels_and_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    grammar = learn_grammar(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity(F.col("text"), grammar)).count() == 0


def test_licenses_of_one_family_are_told_apart(spark):
    said = {"Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
            "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Licensed under the Apache License, Version 1.0.": None,
            "This work is licensed under a Creative Commons Attribution 3.0 International License.": "CC-BY-3.0",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
            "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
            "Licensed under CC BY-NC-SA 4.0": None}
    docs = spark.createDataFrame([(i, "w " * (i % 3) + text, "x") for i, text in enumerate(said)], "doc_id long, text string, license string")
    got = {(r.doc_id, r.license) for r in license_spans(docs).collect()}
    assert got == {(i, name) for i, name in enumerate(said.values()) if name}
    assert license_spans(docs.limit(0)).count() == 0
