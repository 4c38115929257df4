"""Classify why a line fails to parse as a single JSON object, since Spark's parser gives no reason."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagescope.functions.text import WHITE_SPACE

ERROR_MESSAGES = {
    "not_object": "the line does not start with a JSON object",
    "glued": "a second JSON object follows the first on the same line",
    "trailing_text": "other text follows the JSON object",
    "cut_off": "the line ends before its JSON object does",
    "malformed": "the object is not valid JSON",
}

# JSON token patterns. The last token on a line may be truncated.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(?:"|(?:\\(?:u\p{XDigit}{0,3})?)?\z)'
_NUMBER = r"-\z|-?(?:0|[1-9]\d*+)(?:\.\z|(?:\.\d++)?(?:[eE][+-]?(?:\d++|\z))?)"
_LITERAL = r"true|false|null|(?:t|tr|tru|f|fa|fal|fals|n|nu|nul)\z"
_TOKEN = rf"{_STRING}|{_NUMBER}|{_LITERAL}|([^ \t\r\n])"

# Transition table for a pushdown parser: maps the top stack symbol and a token to the symbols that replace it.
# V: value. K: key or end of object. k: key. O, L: comma or end of object (O) or array (L). A: value or end of
# array. E: end of line. Token types are string ("), any other scalar (0), or a punctuation character.
_EXPECTED_NEXT = {
    "V": {'"': "", "0": "", "{": "K", "[": "A"},
    "K": {'"': ":VO", "}": ""},
    "k": {'"': ":VO"},
    ":": {":": ""},
    "O": {",": "k", "}": ""},
    "A": {'"': "L", "0": "L", "{": "KL", "[": "AL", "]": ""},
    "L": {",": "VL", "]": ""},
    "E": {"{": "!glued", " ": "E"},
}


def classify_json_error(line_col: str) -> Column:
    """Return the ``ERROR_MESSAGES`` key for a line that is already known to be invalid."""
    transitions = ", ".join(
        f"'{top}{token}', '{pushed}'"
        for top, rules in _EXPECTED_NEXT.items()
        for token, pushed in rules.items()
    )
    token_types = f"""
        zip_with(
            regexp_extract_all({line_col}, r'{_TOKEN}', 0),
            regexp_extract_all({line_col}, r'{_TOKEN}', 1),
            (token, sign) -> case
                when sign = '' then if(startswith(token, '"'), '"', '0')
                when contains('{{}}[]:,', sign) then sign
                else if(contains('{WHITE_SPACE}', sign), ' ', '?')
            end)"""
    return F.expr(
        f"""
        aggregate(
            {token_types},
            '',
            (expected, kind) -> case
                when startswith(expected, '!') then expected
                when expected = '' then decode(kind, ' ', '', '{{', 'KE', '!not_object')
                else coalesce(
                    map({transitions})[left(expected, 1) || kind] || substr(expected, 2),
                    if(expected = 'E', '!trailing_text', '!malformed'))
            end,
            expected -> if(startswith(expected, '!'), substr(expected, 2), 'cut_off'))"""
    )


def json_error_message(error_code: Column) -> Column:
    map_entries = ", ".join(
        f"'{code}', '{message}'" for code, message in ERROR_MESSAGES.items()
    )
    return F.expr(f"map({map_entries})")[error_code]
