"""SQL that states what the jobs over the HR tables return, one file per result."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path


def statements(folders: Sequence[Path] = ()) -> dict[str, str]:
    """Each file's statement by name, from here and from ``folders``.

    A statement may select from another file's result by its name; that
    statement is put in front of it, so each one runs on the tables alone.
    """
    texts = {p.stem: p.read_text().strip() for folder in (Path(__file__).parent, *folders) for p in sorted(folder.glob("*.sql"))}

    def used(name: str, found: dict[str, str]) -> dict[str, str]:
        for other in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", texts[name]):
            if other in texts and other != name and other not in found:
                used(other, found)
                found[other] = texts[other]
        return found

    def whole(name: str) -> str:
        first = ", ".join(f"{n} AS ({t})" for n, t in used(name, {}).items())
        return f"WITH {first} SELECT * FROM ({texts[name]})" if first else texts[name]

    return {name: whole(name) for name in texts}
