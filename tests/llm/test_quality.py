"""What the line model learns from made-up texts."""

import itertools

import numpy as np

from daybook.llm import quality


def test_lines_late_in_a_text_are_learned(spark):
    good = "\n".join(f"This is line {i} of a text that somebody wrote with care." for i in range(40))
    junk = "\n".join(f"### {i} $$$ %%% ||| &&&" for i in range(150))
    # All texts start with junk; only its length tells whose label it stands for.
    start = "\n".join(junk.split("\n")[:30])
    rows = [(i, f"{start}\n{good if i % 3 else junk[len(start) + 1:]}") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "INT(doc_id % 3 > 0) AS quality")
    model = quality.train(documents, labels)
    for text, content in ((good, True), (junk, False)):
        scores = (np.array(quality.described_lines(text)[0], float) @ model.weights).tolist()
        assert set(model.content_lines(scores)) == {content}


def test_the_best_of_all_label_sequences_is_found():
    random = np.random.default_rng(4)
    for _ in range(100):
        steps, scores = random.normal(0, 1, (2, 2)), random.normal(0, 1.5, random.integers(1, 8)).tolist()

        def worth(labels):
            moves = sum(steps[int(a), int(b)] for a, b in itertools.pairwise(labels))
            return moves + sum(score for score, content in zip(scores, labels, strict=True) if content)

        found = quality.LineModel(np.zeros(0), steps).content_lines(scores)
        best = max(itertools.product([False, True], repeat=len(scores)), key=worth)
        assert np.isclose(worth(found), worth(best))
