"""Walk a JSON document whose keys and depth aren't known beforehand, which no built-in function can do.

These run inside tasks, on one document at a time.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Mapping
from typing import Any


class JsonNumber(str):
    """A JSON number, kept as it was written."""


KINDS = {
    dict: "object",
    list: "list",
    str: "string",
    JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def read_document(body: str) -> dict[str, Any]:
    """The document if it is one JSON object with a results list, else an empty object."""
    try:
        document = json.loads(
            body,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return {}
    return (
        document
        if isinstance(document, dict) and isinstance(document.get("results"), list)
        else {}
    )


def count_fields(body: str) -> Iterator[tuple[str, str, int, list[str]]]:
    """Each path and kind of value in a document, with its count and its steps. `[]` is the step into a list.

    A key may hold `/` or be `[]`, so several series of steps can spell one path. Each series is given as a JSON list
    of keys, with null for the step into a list.
    """
    level = {(key,): [value] for key, value in read_document(body).items()}
    counts: defaultdict[tuple[str, str], dict[str, int]] = defaultdict(dict)
    while level:
        steps, values = level.popitem()
        path, types = "/".join(
            "[]" if step is None else step for step in steps
        ), Counter(map(type, values))
        for kind, n in types.items():
            counts[path, KINDS[kind]][json.dumps(steps)] = n
        below = defaultdict(list)
        for value in values if dict in types or list in types else ():
            if isinstance(value, list):
                below[None].extend(value)
            elif isinstance(value, dict):
                for key, inner in value.items():
                    below[key].append(inner)
        level.update({(*steps, step): inner for step, inner in below.items()})
    return (
        (path, kind, sum(by_steps.values()), sorted(by_steps))
        for (path, kind), by_steps in counts.items()
    )


def values_outside(
    body: str, declared: Container[tuple[str, ...]]
) -> Iterator[tuple[int, str, str]]:
    """The report position, path and text of each non-null scalar whose path isn't declared. Lists add no step."""
    for position, report in enumerate(read_document(body).get("results", ()), start=1):
        for path, text, _ in _iter_scalars(report):
            if path not in declared:
                yield position, "/".join(path), text


def gather_undeclared(
    body: str, declared: Mapping[str, Container[tuple[str, ...]]], key: str
) -> str:
    """The results with a further `key` in the entries of the patient's lists that `declared` has paths for.

    It maps the entry's other paths to the scalar reached through each list's first element, or else to null. An
    unreadable text, and one without such paths, is returned as it is.
    """
    document, changed = read_document(body), False
    for report in document.get("results", ()):
        patient = _get_member(report, "patient", dict)
        for name, paths in declared.items():
            for entry in _get_member(patient, name, list):
                found: dict[str, str | None] = {}
                for path, text, leading in (
                    _iter_scalars(entry) if isinstance(entry, dict) else ()
                ):
                    if path not in paths and found.get("/".join(path)) is None:
                        found["/".join(path)] = text if leading else None
                if found or _get_member(entry, key, dict):
                    entry[key], changed = found, True
    return json.dumps({"results": document["results"]}) if changed else body


def _get_member(holder: Any, key: str, kind: type) -> Any:
    """An object's member if it is of that kind, else an empty one."""
    value = holder.get(key) if isinstance(holder, dict) else None
    return value if isinstance(value, kind) else kind()


def _iter_scalars(root: Any) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Each non-null scalar's keys and text, and whether it lies in the first element of every list above it."""
    pending = [((), root, True)]
    while pending:
        path, value, leading = pending.pop()
        if isinstance(value, dict):
            pending.extend(
                ((*path, key), inner, leading) for key, inner in value.items()
            )
        elif isinstance(value, list):
            pending.extend(
                (path, inner, leading and not at) for at, inner in enumerate(value)
            )
        elif value is not None:
            yield path, json.dumps(value) if isinstance(value, bool) else value, leading
