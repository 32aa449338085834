"""How tightly sequences are filled, and that no piece is lost or overlaps another."""

import os

import numpy as np
from tokenizers import Tokenizer

from daybook.llm import packing
from daybook.llm.word_ids import WordIds


def fewest_bins(lengths, capacity):
    """The fewest bins that hold all lengths, by trying every placement."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for at in {room: at for at, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [*rooms[:at], rooms[at] - lengths[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_best_fit_is_near_the_fewest_bins():
    random = np.random.default_rng(5)
    for _ in range(60):
        lengths = np.sort(random.integers(1, 21, 9))[::-1]
        bins, offsets, fill = packing.best_fit(lengths, 20)
        assert len(fill) <= fewest_bins(lengths.tolist(), 20) + 1
        for number, full in enumerate(fill):
            own = np.flatnonzero(bins == number)
            ends = np.cumsum(lengths[own])
            assert full == ends[-1] <= 20 and (offsets[own] == ends - lengths[own]).all()


def test_merged_groups_fill_their_sequences(spark):
    random = np.random.default_rng(6)
    lengths = np.minimum(random.lognormal(5, 1, 4000).astype(int) + 1, 2048)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    placed = packing.pack(pieces, per_group=200).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(placed.doc_id) == list(range(len(lengths)))
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (placed.offset == before).all() and placed.groupby("sequence_id").length.sum().max() <= 2048
    assert placed.sequence_id.nunique() <= 1.01 * lengths.sum() / 2048 + 1


def test_words_with_final_signs_are_read_as_letters_and_signs(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up words, with a special token and marks that join the letter before them.
    letters = ["Harbour", "ÉTÉ", "straße", "it's", "x1", "H\u0331", "<|endoftext|>", "ПРИВЕТ"]
    texts = [f"{word}{end} {word.lower()}" for word in letters for end in ("", ".", "!!", "###", ".'", "'", "|>", "_*")]
    tokenizer = Tokenizer.from_file(path)
    right = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(path).encode(texts)] == right

    whole, find = [], WordIds._whole
    monkeypatch.setattr(WordIds, "_whole", lambda words, text: whole.append(text) or find(words, text))
    WordIds(path).encode(["Harbour!! garden!! été!! harbour!!"])
    assert whole == ["!!"]
