"""Column-name clean-up for partner files (runs on the driver over header names only)."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame


def fold_accents(text: str) -> str:
    """Vietnamese and other accents removed; đ/Đ become d/D."""
    text = text.replace("đ", "d").replace("Đ", "D")
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def clean_name(name: str, upper: bool = False) -> str:
    """Lower-case (or upper-case), accents folded, blanks to '_', other punctuation removed."""
    t = fold_accents(str(name)).strip()
    t = re.sub(r"\s+", "_", t)
    t = re.sub(r"[^0-9A-Za-z_]", "", t)
    t = re.sub(r"_+", "_", t).strip("_")
    return t.upper() if upper else t.lower()


def clean_names(df: DataFrame, upper: bool = False) -> DataFrame:
    """The DataFrame with every column name cleaned; clashes get a numeric suffix."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        n = clean_name(c, upper) or "col"
        if n in seen:
            seen[n] += 1
            n = f"{n}_{seen[n]}"
        else:
            seen[n] = 0
        names.append(n)
    return df.toDF(*names)
