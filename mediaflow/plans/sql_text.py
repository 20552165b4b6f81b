"""DuckDB spellings of the text rules, used to state reference SQL for the jobs' own tests."""

# Every code point Python's str.strip() removes: Unicode White_Space plus U+001C to U+001F.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}]"
)


def ustrip(expr: str) -> str:
    """SQL stripping Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def strip_astral(expr: str) -> str:
    """SQL removing code points U+10000 to U+10FFFF from ``expr``."""
    return f"regexp_replace({expr}, '[\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')"


def epoch_ts(expr: str) -> str:
    """SQL turning epoch seconds into a UTC timestamp, null when not finite."""
    return f"CASE WHEN isfinite({expr}) THEN make_timestamp(round({expr} * 1000000)::BIGINT) END"


def utc_ts(expr: str) -> str:
    """SQL reading 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp, null when unreadable."""
    return f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"


def items(expr: str) -> str:
    """SQL splitting a comma list: items stripped, empty items dropped."""
    return f"list_filter(list_transform(string_split({expr}, ','), lambda x: {ustrip('x')}), lambda x: x <> '')"
