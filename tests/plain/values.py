"""Pure-Python reference implementations of the value parsers."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urljoin

from tests.plain.pages import Document, visible_text

UNPARSEABLE = object()
RENTED_STATUSES = (
    "verhuurd",
    "onder optie",
    "onder bod",
    "verhuurd onder voorbehoud",
    "recently rented",
)
NUMBER_PATTERNS = {
    "amount": r"(?s).*?\b(\d{1,3}(?:[.,]\d{3})+|\d+).*",
    "count": r"(?s)(\d+).*",
    "year": r"(\d+)",
    "number": r"(-?\d+(?:\.\d+)?)",
    "nonzero": r"(-?\d+(?:\.\d+)?)",
}


def clean(text):
    return (text or "").strip() or None


def status(text):
    return "rented" if (clean(text) or "").lower() in RENTED_STATUSES else "available"


def number(parser, text, column):
    if not (text := clean(text)):
        return None
    match = re.fullmatch(
        NUMBER_PATTERNS[parser],
        text.split("-")[-1].strip() if parser == "year" else text,
        re.ASCII,
    )
    if not match:
        return UNPARSEABLE
    value = Decimal(re.sub("[.,]", "", match[1]) if parser == "amount" else match[1])
    if column in ("lat", "lon"):
        value = float(value)
    elif abs(value) >= (10**8 if column == "servicecosts" else 2**31):
        return UNPARSEABLE
    else:
        value = (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if column == "servicecosts"
            else int(value)
        )
    return None if parser == "nonzero" and value == 0 else value


def none_if_unparseable(value):
    return None if value is UNPARSEABLE else value


def bedrooms(text):
    match = re.search(r"([0-9]+)\s*slaapkamer", text or "")
    return match and none_if_unparseable(number("count", match[1], "bedrooms"))


def street(text):
    line = re.sub(
        r"([0-9]+[A-Za-z]*) tm [0-9]+[A-Za-z]*", r"\1", " ".join((text or "").split())
    )
    line = re.sub(" (I|II|III|IV|V)$", "", line)
    match = re.search(r"(?:^| )([0-9]+ [A-Za-z]|[0-9]+|[0-9]+[A-Za-z-]\S*)$", line)
    return {
        "street": clean(line[: match.start()] if match else line),
        "streetnr": match and match[1],
    }


def address(text):
    if match := re.search(r"(?s)([0-9]{4})\s*([A-Za-z]{2})\b,?(.*)", text or ""):
        return {"zipcode": match[1] + match[2], "city": clean(match[3])}
    return {"zipcode": None, "city": clean(text) and text.split()[-1]}


def title_city(text):
    text = clean(text) or ""
    left, hyphen, right = text.rpartition(" - " if " - " in text else "-")
    return (
        street(left) | {"city": clean(right.replace("St.", ""))}
        if hyphen
        else street(text) | {"city": None}
    )


def parse_numeric_date(text):
    match = re.fullmatch("([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def resolve(link, base, keep_absolute=False):
    if link is None or re.match("[A-Za-z][A-Za-z0-9+.-]*:", link):
        match = not keep_absolute and re.fullmatch(
            r"([^/]*//[^/?#]*)(?=/)(.*/\..*)", link or ""
        )
        return urljoin(*match.groups()) if match else link
    return base and urljoin(base, link)


def urls(links, base, keep_absolute=False):
    resolved = (
        resolve(link.strip().replace("\\/", "/"), base, keep_absolute)
        for link in links or []
        if clean(link)
    )
    return [link for link in resolved if link]


def parse(rule, items, base):
    parser = rule["parser"]
    field = rule["field"]
    first_item = clean(items[0]) if items else None
    if parser in NUMBER_PATTERNS:
        return number(parser, first_item, field)
    if parser in ("text", "lines", "html"):
        text = "\n".join(items) if parser == "lines" else first_item or ""
        text = visible_text(Document(text).root) if parser == "html" else text
        text = text.strip().removeprefix(rule["drop_prefix"] or "")
        return clean(text.split(rule["cut_at"])[0] if rule["cut_at"] else text)
    parsers = {
        "status": lambda: status(first_item),
        "bedrooms": lambda: bedrooms(first_item),
        "compact": lambda: first_item and "".join(first_item.split()),
        "street": lambda: street(first_item)[field],
        "address": lambda: address(first_item)[field],
        "title_city": lambda: title_city(first_item)[field],
        "urls": lambda: urls(items, base),
        "style_urls": lambda: urls(
            [link for item in items for link in re.findall(r"url\((.*?)\)", item)[:1]],
            base,
        ),
        "present": lambda: int(any(map(clean, items))),
        "equals": lambda: int(rule["keyword"] in map(clean, items)),
        "contains": lambda: int(any(rule["keyword"] in item for item in items)),
        "furnished": lambda: (
            "furnished" if re.search(r"(?i)\bgemeubileerd", " ".join(items)) else None
        ),
    }
    return parsers[parser]()
