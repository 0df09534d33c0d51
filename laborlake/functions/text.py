"""ASCII folding of code-list labels.

A Latin letter with an accent, tilde, cedilla or other diacritic becomes its
base letter in the same case; a few symbols get an ASCII stand-in; every
other character (spaces, other scripts, letters such as 'ß' or 'ø' that are
not a base letter plus marks) is kept.  The letter table is derived from
Unicode canonical decomposition rather than typed out, and applied with the
JVM-side ``translate``, so folding stays inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols that are not letters with marks but have an agreed ASCII form:
# masculine ordinal, feminine ordinal, en dash.
SYMBOL_FOLDS = {"º": "o", "ª": "a", "–": "-"}

# Unicode blocks scanned for decomposable Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, Latin Extended Additional.
_LATIN_RANGES = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]


def _letter_folds() -> dict[str, str]:
    folds = {}
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base, marks = parts[0], parts[1:]
            if marks and base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in marks):
                folds[ch] = base
    return folds


FOLDS: dict[str, str] = {**_letter_folds(), **SYMBOL_FOLDS}
_FROM = "".join(FOLDS.keys())
_TO = "".join(FOLDS.values())


def ascii_fold(c: Column | str) -> Column:
    """'São Paulo' -> 'Sao Paulo', 'Nº 1ª – x' -> 'No 1a - x'; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _FROM, _TO)


def ascii_fold_text(text: str | None) -> str | None:
    """The same folding for a Python string (used by tests and small helpers)."""
    if text is None:
        return None
    return text.translate(str.maketrans(FOLDS))
