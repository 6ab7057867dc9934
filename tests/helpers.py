import os

from revlens.sources.loading import load_csv
from revlens.tables import Tables


def text(v) -> str:
    return "NULL" if v is None else str(v)


def row_key(row) -> tuple:
    """Sort key that orders rows holding NULLs."""
    return tuple((v is None, str(v)) for v in row)


def rows_text(df, ordered: bool = False) -> list[str]:
    out = [",".join(text(v) for v in r) for r in df.collect()]
    return out if ordered else sorted(out)


def tables_from_csv(spark, folder: str, inputs: dict[str, str]) -> Tables:
    """Write each CSV text to ``folder`` and load it with the CSV loader."""
    frames = {}
    for name, body in inputs.items():
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)
        frames[name] = load_csv(spark, path, name)
    return Tables(**frames)
