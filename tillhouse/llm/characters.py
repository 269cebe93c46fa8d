"""Vectorized Unicode character classification and word segmentation for UTF-8 texts."""

import numpy as np
import regex

from tillhouse.llm.arrays import find_run_offsets

SPACE, LETTER, MARK, NUMBER, SYMBOL = range(5)
_CHAR_CLASS_PATTERN = regex.compile(r"(\p{White_Space})|(\p{L})|(\p{M})|(\p{N})|(.)")


def _classify_code_point(code_point: int) -> int:
    return _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex - 1


_BYTE_CLASSES = bytes(map(_classify_code_point, range(256)))


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of its character. The input must be valid UTF-8."""
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        distinct, inverse = np.unique(
            decode_code_points(data[non_ascii]), return_inverse=True
        )
        lookup = np.array(
            [_classify_code_point(point) for point in distinct.tolist()], np.uint8
        )
        classes[non_ascii] = lookup[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return classes


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def words(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of byte runs that share a nonzero class."""
    run_offsets = find_run_offsets(classes, within=offsets)
    word_runs = np.flatnonzero(classes[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    return starts, run_offsets[word_runs + 1], np.searchsorted(starts, offsets)
