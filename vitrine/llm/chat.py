"""Format conversations as token ids with a loss mask.

Segments (role, text) are encoded one by one and reserved ids are put between
them, so no text can produce a turn marker.  Control strings inside a text are
escaped reversibly as well, which keeps the decoded form unambiguous.  The
loss mask, true on the tokens of assistant texts, is a running sum over
segment borders.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MARKERS = ("<|turn|>", "<|text|>", "</s>")
"""Written before a role, between role and text, and after the text."""

CONTROLS = (*MARKERS, "<s>", "[INST]", "[/INST]")
"""Strings that texts may hold only in escaped form."""

_CONTROL = re.compile("|".join(f"{re.escape(c[0])}\\\\*{re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in CONTROLS))


_LONG_SPACE = re.compile(r"(\s{10000})")
"""Runs of white space are encoded in pieces, since the split pattern's look-ahead fails on endless ones."""


def escape(text: str) -> str:
    r"""Put a backslash after the first character of each control string: ``<\/s>``.

    Already escaped ones get one more, so ``unescape`` restores any text.
    """
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


class ChatFormat:
    """Encodes turns with a byte-level vocabulary and reads them back.

    The three markers take the ids after the vocabulary's last one.
    """

    def __init__(self, ranks: bytes) -> None:
        self.encoding = _encoding(ranks)
        self.turn, self.text, self.end = (self.encoding.max_token_value + 1 + k for k in range(3))

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and loss mask of one turn."""
        name, said = ([token for piece in _LONG_SPACE.split(escape(part)) for token in self.encoding.encode_ordinary(piece)]
                      for part in (role, text))
        ids = np.array([self.turn, *name, self.text, *said, self.end], np.int32)
        borders = np.zeros(len(ids), np.int8)
        if role == "assistant" and said:
            borders[len(name) + 2] += 1
            borders[-1] -= 1
        return ids, np.cumsum(borders, dtype=np.int8).astype(bool)

    def decode(self, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
        """(role, text, text under the mask, characters of the formatted turn)."""
        border = int(np.flatnonzero(ids == self.text)[0])
        parts = [self.encoding.decode(x.tolist()) for x in (ids[1:border], ids[border + 1:-1], ids[loss])]
        return (*map(unescape, parts), sum(map(len, MARKERS)) + len(parts[0]) + len(parts[1]))


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """(conv_id, turn, ids, loss) for each row (conv_id, turn, role, text).

    A conversation's rows in order of ``turn`` are its token sequence.  Each
    turn is formatted where it lies, so one endless conversation is no more
    work for a task than many short ones.  NULL roles and texts are empty;
    repeated turns each stay.  ``vocabulary`` is a file of base64 tokens and
    ranks that the session's machine can open; tasks get its contents.
    """
    with open(vocabulary, "rb") as file:
        ranks = conversations.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = ChatFormat(ranks.value)
        for rows in batches:
            turns = [chat.encode(r or "", t or "") for r, t in zip(rows.pop("role"), rows.pop("text"))]
            yield rows.assign(ids=[t[0] for t in turns], loss=[t[1] for t in turns])

    return conversations.select("conv_id", "turn", "role", "text").mapInPandas(
        run, "conv_id long, turn long, ids array<int>, loss array<boolean>")


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What each conversation says, read back from its formatted turns.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` covers the text under the loss mask.  Turns are
    digested as they stream by in order, whatever a conversation's length.
    Equal turn numbers are taken in the order of their tokens.
    """
    with open(vocabulary, "rb") as file:
        ranks = formatted.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, current, state = ChatFormat(ranks.value), None, None
        for rows in batches:
            done = []
            for conv, ids, loss in zip(rows["conv_id"].astype(object).where(rows["conv_id"].notna(), None),
                                       rows["ids"], rows["loss"]):
                if state is None or conv != current:
                    done += [_summary(current, state)] if state else []
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learnt, chars = chat.decode(np.asarray(ids), np.asarray(loss, bool))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += chars
            yield pd.DataFrame(done, columns=columns)
        yield pd.DataFrame([_summary(current, state)] if state else [], columns=columns)

    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    columns = [c.split()[0] for c in schema.split(", ")]
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    return ordered.mapInPandas(run, schema)


def _summary(conv, state: list) -> tuple:
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
