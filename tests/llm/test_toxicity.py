import random

import pytest
from pyspark.sql import functions as F

from airtide.llm import jobs, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences in which one group is named in most of the toxic ones."""
    rng = random.Random(4)
    neutral = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(5)]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = rng.choices(neutral, k=12) + ["grumble" if toxic else "pleasant"] * (i % 3 > 0)
        words += ["women"] * (rng.random() < (0.8 if toxic else 0.1)) + ["men"] * (rng.random() < 0.1)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows + [(None, None, None), (700, None, 0)], "doc_id long, text string, toxic int")


def test_a_group_mention_does_not_move_the_score(labelled):
    model = toxicity.fit(labelled, labelled)
    women, men, insult = (model.score(f"the {w} over there") for w in ("women", "men", "grumble"))
    assert abs(women - men) < 0.05
    assert insult > women + 0.2


def test_one_class_or_none(labelled):
    clean = toxicity.fit(labelled, labelled.where("toxic = 0"))
    assert clean.score("grumble") < 0.01
    assert toxicity.fit(labelled, labelled.where("false")).score("") < 0.01


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.toxicity_scores(spark, folder)
    assert scored.count() == 10000
    held = scored.where("held_out").join(labels, "doc_id")
    right, toxic, found = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum("toxic"),
                                   F.sum(F.col("toxic") * F.col("predicted"))).first()
    assert right >= 0.97 and found >= 0.85 * toxic
