"""Generate weakly labelled training data for the secret tagger when no manual annotations exist.

Regex matches are labelled as secrets. To help the tagger generalize beyond the patterns, random
credentials are injected into the text as they would appear in config files, code, commands, URLs and
connection strings. Hard negatives are injected too: paths, identifiers, checksums and placeholders.
All injected values are synthetic and grant no access.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from letmill.llm.secret_patterns import scan_text

Example = tuple[str, list[tuple[int, int]]]

# In a template, `{a12}` expands to 12 characters from alphabet a, and `{a8-20}` to between 8 and 20.
ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase + string.digits,
    "m": "!!#$%&*@^",
    "u": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits + "-_",
}

# Common words in technical text.
WORDS = """abstract account admin api app application archive backup base bin blue bucket build cache class client
    cloud cluster config connection context controller core data database default deploy dev docs error event
    exception factory file format handler home http image index internal item java json lib linux list local log main
    manager message model module network node object orange output package page parser path prod project provider
    proxy python query reference release report request resource response schema server service session settings
    share source spring src static storage stream string summer system table test thread user usr utils value var web
    winter worker""".split()

# `{name}` expands to one of these templates; `{Name}` capitalizes the result and `{NAME}` uppercases it.
# Secrets are delimited by « and ».
VALUE_TEMPLATES = {
    "evident": """AKIA{u16} ASIA{u16} AIza{w35} ghp_{a36} glpat-{w20} sk-{a32-48} sk_live_{a24} SG.{w22}.{w43}
        xoxb-{d11-13}-{d11-13}-{a24} eyJ{a17-33}.eyJ{a24-60}.{w43} {l2-6}_{a24-48} {l2-4}-{word}-{w24-48} {a24-64}
        {b32-64} {b43}=""".split(),
    "key": "{evident} {evident} {a12-30} {l12-32} {h16-64} {h32} {h40} {w20-40} {b22}== {a15-27}= {uuid}".split(),
    "password": """{a8-20} {a8-14} {l8-16} {word}{d1-4} {Word}{d2-4} {Word}{d2-4}{m1} {Word}{m1}{d2-4} {leet}{Leet}
        {Leet}{m1}{Leet} {leet}{d2} {Leet}{Word}{m1} {a3-9}{m1}{a3-8} {a1-4}{m1}{a2-5}{m1}{a2-5} {Word}{Word}{d1-3}
        {a4-8}-{a4-8}-{a4-8} {Word}_{d2-4}{m1} {word}-{word}-{d2}""".split(),
    "uuid": ["{h8}-{h4}-{h4}-{h4}-{h12}"],
    "host": """{word}.example {word}.{word}.example {word}-{d1}.{word}.example {word}{d1-2} localhost
        10.0.{d1}.{d2}""".split(),
    "file": """{word}.json {word}_{word}.py {Word}{Word}.java {word}{word}.so.{d1} {word}-{version}.tar.gz
        IMG_{d8}.jpg""".split(),
    "folder": """{word} {word} {word} {Word} {word}{d1} v{d1} {word}-{word} {word}_{word} {d1-4} x86_64
        {word}{version}""".split(),
    "path": """/{folder}/{folder}/{file} /{folder}/{folder}/{folder}/{folder}
        {folder}/{folder}/{folder}/{folder}/{file}""".split(),
    "url": """https://{host}/{folder}/{folder}/{file} http://{host}:{d4}/{folder}?{word}={d1-3}&{word}={word}
        https://{host}/{folder}/{folder}/{identifier}#{word}-{word} {word}://{host}:{d4}/{word}
        {word}://{word}@{host}/{word}""".split(),
    "version": "{d1}.{d1-2} {d1}.{d1-2}.{d1-2} {d1}.{d1}.{d1}-rc{d1}".split(),
    "identifier": """{Word}{Word}{Word} {Word}{Word}{Word}{Word}{Word} get{Word}{Word}By{Word} {WORD}{Word}{Word}
        {word}_{word}_{word}_{word} {WORD}_{WORD}_{WORD} {Word}{d1-3}{Word}{Word} {word}{d1-2}_{word}_v{d1}
        {word}.{word}.{Word}{Word}{Word} {WORD}_{WORD}_{d3}_{WORD}{d3} {word}{word}{word}""".split(),
    "harmless": """{word} {word}{d1-4} {d1-16} {h7-12} {u5-10} v{version} {d4}-{d2}-{d2} {d4}-{d2}-{d2}T{d2}:{d2}:{d2}Z
        {uuid} {word}.{d2}@{host} {host} {file} {path} {path} {url} {url} {identifier} {identifier} {identifier}
        {word}-{h9}-{l5} {u2-3}-{d4}-{u4} {a1-3} {u1}-{Word}-{Word}""".split(),
    "placeholder": """None null true ******** {word} $({word}) ${{WORD}_{WORD}} ${WORD}_{WORD} <your-{word}>
        YOUR_{WORD}_HERE {word}.{word} {word}.{word}["{WORD}"] {identifier}() {word}_{word} {{{word}}}""".split(),
    "pass": "password password password passwd pwd pass passphrase".split(),
    "token": "token token secret key api_key apikey access_key secret_key private_key credential auth sig".split(),
    "passname": """{pass} {pass} {Pass} {word}_{pass} {WORD}_{PASS} {WORD}{PASS} {word}{Pass}
        {word}.{word}.{pass}""".split(),
    "tokenname": "{token} {token} {word}_{token} {WORD}_{TOKEN} {word}{Token} {Word}-{Token}".split(),
    "name": "id name user host version {word} {Word} {word}_{word} {WORD}_{WORD} {token}_{word} {pass}_{word}".split(),
    "checksum": [
        "commit {h40}",
        "sha256:{h64}",
        "checksum: {h32-64}",
        "{word}_id={h16-32}",
        "{word}_id={uuid}",
    ],
    "prose": [
        "The {word} {word} is {word}.",
        "{Word} {word}, {word} {word}:",
        "See the {word} at",
        "and {word} it.",
    ],
}
ASSIGNMENT_TEMPLATES = (
    *(
        "%s=%s",
        "%s=%s",
        "%s = %s",
        "%s: %s",
        "%s: %s",
        '%s = "%s"',
        "%s='%s'",
        '"%s": "%s",',
        "'%s' => '%s',",
    ),
    *(
        "--%s %s --{word}",
        "<%s>%s</{word}>",
        '{word}.%s("%s");',
        "{Word}={word};%s=%s;{Word}={word}",
    ),
    *(
        "{url}?%s=%s&{word}={d1}",
        "the %s is %s",
        "my %s is %s.",
        '{word}({word}="{word}", %s="%s")',
    ),
)
SECRET_TEMPLATES = (
    *(
        template % pair
        for template in ASSIGNMENT_TEMPLATES
        for pair in [("{passname}", "«{password}»"), ("{tokenname}", "«{key}»")]
    ),
    *[
        "«{evident}»",
        "{prose} «{evident}» {prose}",
        "{name}=«{evident}»",
        '{word}("«{evident}»")',
    ]
    * 3,
    *[
        "{word}://{word}:«{password}»@{host}:{d4}/{word}",
        "{name}={word}://{name}:«{password}»@{host}/{word}",
    ]
    * 2,
    *(
        "{word}://:«{password}»@{host}",
        "https://{word}:«{key}»@{host}/{path}",
        "curl -u {word}:«{password}» {url}",
    ),
    *(
        "Authorization: Bearer «{key}»",
        '-H "Authorization: Bearer «{key}»"',
        "Authorization: Basic «{key}»",
    ),
    *(
        "with {pass} «{password}» {prose}",
        "{pass} '«{password}»';",
        "{token} «{key}»",
        "{pass} to «{password}»",
    ),
)
HARD_NEGATIVE_TEMPLATES = (
    *(template % ("{name}", "{harmless}") for template in ASSIGNMENT_TEMPLATES),
    *(
        template % (name, "{placeholder}")
        for template in ASSIGNMENT_TEMPLATES[1:8]
        for name in ("{passname}", "{tokenname}")
    ),
    *[
        "{harmless}",
        "{prose} {harmless} {prose}",
        "{word} {harmless} {harmless}",
        "{identifier}({identifier})",
    ]
    * 4,
    *("{checksum}", "{prose} {checksum}"),
    *(
        "the {pass} is {word}",
        "a {token} of {word}",
        "{token} {word}.",
        "{pass} {word}",
    ),
)


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[2]:
            return "".join(
                rng.choices(
                    ALPHABETS[match[1]],
                    k=rng.randint(int(match[2]), int(match[3] or match[2])),
                )
            )
        name = match[1].lower()
        text = (
            _fill_template(rng.choice(VALUE_TEMPLATES[name]), words, rng)
            if name in VALUE_TEMPLATES
            else rng.choice(words)
        )
        text = text.translate(str.maketrans("aeio", "4310")) if name == "leet" else text
        return (
            text.upper()
            if match[1].isupper()
            else text.capitalize() if match[1].istitle() else text
        )

    return re.sub(r"\{([A-Za-z]+)(?:(\d+)(?:-(\d+))?)?\}", expand_placeholder, template)


def generate_weakly_labelled_examples(
    texts: Iterable[str], seed: int = 0
) -> list[Example]:
    """Inject one synthetic snippet at a word boundary in each text, and return it with all of its secret spans."""
    rng, examples = random.Random(seed), []
    for text in texts:
        words = rng.choice([WORDS, re.findall("[a-z]{3,12}", text) or WORDS])
        before_secret, *rest = re.split(
            "[«»]",
            _fill_template(
                rng.choice(rng.choice([SECRET_TEMPLATES, HARD_NEGATIVE_TEMPLATES])),
                words,
                rng,
            ),
        )
        insert_pos = rng.choice(
            [
                0,
                len(text),
                *(space.end() for space in re.finditer(r"(?<=[\w.,]) (?=\w)", text)),
            ]
        )
        head, tail = text[:insert_pos].rstrip(), text[insert_pos:]
        prefix = head + rng.choice(" \n") * bool(head) + before_secret
        text = prefix + "".join(rest) + rng.choice(" \n") * bool(tail) + tail
        findings = [(0, finding) for finding in scan_text(head)] + [
            (len(text) - len(tail), finding) for finding in scan_text(tail)
        ]
        spans = [
            (offset + finding.secret_start, offset + finding.end)
            for offset, finding in findings
        ]
        examples.append(
            (
                text,
                spans
                + [(len(prefix), len(prefix) + len(secret)) for secret in rest[:1]],
            )
        )
    return examples
