"""Pure-Python, line-by-line reference model of the JSON log rules, used to verify Spark output."""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

IDS = ("uid", "uid2", "tid", "tid2")

_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s{}\[\]:,"]+')


@dataclass
class JsonNode:
    """A parsed JSON value and its source text, with whitespace between tokens removed."""

    source: str = "null"
    members: dict[str, JsonNode] = field(default_factory=dict)
    elements: list[JsonNode] = field(default_factory=list)

    def __getitem__(self, key: str) -> JsonNode:
        return self.members.get(key, JsonNode())

    @property
    def is_object(self) -> bool:
        return self.source.startswith("{")

    @property
    def text(self) -> str | None:
        return json.loads(self.source) if self.source[0] in '"n' else self.source

    def texts(self, without: str | None = None) -> dict[str, str | None] | None:
        texts = {
            key: value.text for key, value in self.members.items() if key != without
        }
        return texts if self.is_object else None


def parse_json(line: str) -> JsonNode:
    """Parse a line's first JSON value; return a null node for invalid JSON or duplicate keys."""

    def reject(_):
        raise ValueError

    def check_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    line = line.lstrip(" \t")
    try:
        _, end = json.JSONDecoder(
            object_pairs_hook=check_unique_keys, parse_constant=reject
        ).raw_decode(line)
    except ValueError:
        return JsonNode()
    return _parse_node(_TOKEN.findall(line[:end]), 0)[0]


def _parse_node(tokens: list[str], start: int) -> tuple[JsonNode, int]:
    node, pos = JsonNode(), start + 1
    if tokens[start] in ("{", "["):
        while tokens[pos] not in ("}", "]"):
            pos += tokens[pos] == ","
            if tokens[start] == "{":
                key = json.loads(tokens[pos])
                node.members[key], pos = _parse_node(tokens, pos + 2)
            else:
                element, pos = _parse_node(tokens, pos)
                node.elements.append(element)
        pos += 1
    node.source = "".join(tokens[start:pos])
    return node, pos


def is_blank(text: str | None) -> bool:
    return all(
        char in "\t\n\v\f\r\x1c\x1d\x1e\x1f"
        or (
            unicodedata.category(char).startswith("Z")
            and char not in "\xa0\u2007\u202f"
        )
        for char in text or ""
    )


def event_time(root: JsonNode) -> datetime | None:
    if not re.fullmatch(r'-?[0-9].*|"[-+]?[0-9]+"', root["ti"].source):
        return None
    try:
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=int(Decimal(root["ti"].text))
        )
    except OverflowError:
        return None


def validate_line(line: str) -> str:
    root = parse_json(line)
    data, ext = root["data"], root["data"]["ext"]
    violations = {
        "blank_line": is_blank(line),
        "malformed": not root.is_object,
        "no_data": not data.is_object,
        "no_time": event_time(root) is None,
        "no_ext": not ext.is_object,
        "no_list": "list" not in ext.members,
        "no_identity": all(is_blank(ext[name].text) for name in IDS),
        "no_type": is_blank(ext["type"].text),
        "bad_list": not ext["list"].source.startswith("["),
        "bad_device": "device" in data.members and not data["device"].is_object,
    }
    return next((rule for rule, violated in violations.items() if violated), "accepted")


def identity_hash(identity: str) -> str:
    return hashlib.md5(
        identity.encode()[: len(identity.encode("utf-16-le")) // 2]
    ).hexdigest()


def salted_key(identity: str, time: datetime) -> str:
    digest = identity_hash(identity)
    return f"{digest[:2]}|{time.isoformat(' ', 'milliseconds').replace('.', ':')}|{digest[2:8]}"


def row_key(line: str) -> str:
    root = parse_json(line)
    identity = "|".join(root["data"]["ext"][name].text or "" for name in (*IDS, "type"))
    return salted_key(identity, event_time(root))


def item_cells(
    line: str, device_values: str = "item"
) -> Iterator[tuple[int, int, str, str, str]]:
    """Yield ``(item_no, group_no, row_key, qualifier, cell_value)`` unless the line is rejected."""
    if validate_line(line) != "accepted":
        return
    root, key = parse_json(line), row_key(line)
    data, ext = root["data"], root["data"]["ext"]
    for item_no, item in enumerate(
        node for node in ext["list"].elements if node.is_object
    ):
        device_source = item if device_values == "item" else data["device"]
        groups = [
            ext.texts(without="list"),
            {f"list_{name}": text for name, text in item.texts().items()},
            {"time": event_time(root).isoformat(timespec="seconds")},
            {"ip": ext["ip"].text or ""},
            {"sdkVersion": data["v"].text},
            {"sdkVersion": data["v2"].text},
            {
                f"device_{name}": device_source[name].text
                for name in data["device"].members
            },
        ]
        for group_no, cells in enumerate(groups):
            for qualifier, value in cells.items():
                if group_no == 3 or not is_blank(value):
                    yield item_no, group_no, key, qualifier, value


def latest_cells(
    lines: Iterable[str], device_values: str = "item"
) -> dict[tuple[str, str], str]:
    cells = sorted(cell for line in lines for cell in item_cells(line, device_values))
    return {(key, qualifier): value for _, _, key, qualifier, value in cells}
