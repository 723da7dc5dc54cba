"""Byte-level BPE vocabularies: reading their files and cutting texts into pre-tokens.

Files are read on the driver; the tables are bounded by the vocabulary and go to
the tasks with the functions that use them.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import regex

# The pattern by which these vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRE_TOKEN = regex.compile(PATTERN)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pre_tokens(text: str, at_once: int = 1_000_000) -> Iterator[list[str]]:
    """The pre-tokens of a text, in lists of bounded length."""
    if len(text) <= at_once:
        yield _PRE_TOKEN.findall(text)
        return
    found = map(regex.Match.group, _PRE_TOKEN.finditer(text))
    while some := list(islice(found, at_once)):
        yield some


def byte_characters() -> list[str]:
    """The character that stands for each byte in a .json vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


def rank_table(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a .tiktoken or .json file, without special tokens."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored["added_tokens"]}
    to_byte = {character: byte for byte, character in enumerate(byte_characters())}
    return {bytes(map(to_byte.__getitem__, token)): rank
            for token, rank in stored["model"]["vocab"].items() if token not in special}


def special_tokens(path: str) -> dict[str, int]:
    """Special strings of a .json vocabulary to their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Merges(NamedTuple):
    """Merge rules as arrays: sorted pairs (left id << 32 | right id) with rank and resulting id."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray


def merge_table(path: str) -> Merges:
    """The merge rules of a .json vocabulary."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids = model["vocab"]
    rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
    pairs = np.array([ids[left] << 32 | ids[right] for left, right in rules], np.int64)
    merged = np.array([ids[left + right] for left, right in rules], np.int64)
    order = np.argsort(pairs)
    return Merges(np.array([ids[character] for character in byte_characters()], np.int64),
                  pairs[order], order, merged[order])
