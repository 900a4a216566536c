"""Regular expressions that match exactly the valid text representations of each column type."""


def _bounded_number_pattern(limit: int) -> str:
    """Build a regex for an integer from 0 to ``limit``, allowing leading zeros.

    A matching number has fewer digits than the limit, shares a prefix with it followed by a lower
    digit, or equals the limit.
    """
    digits = str(limit)
    below_limit_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return (
        f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(below_limit_patterns)}|{digits})"
    )


def _integer_pattern(bits: int) -> str:
    max_magnitude = 2 ** (bits - 1)
    return f"{_bounded_number_pattern(max_magnitude - 1)}|-{_bounded_number_pattern(max_magnitude)}"


_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)"
)
_DATE_PATTERN = (
    f"(?:(?!0000)[0-9]{{4}}-(?:{_MONTH_DAY_PATTERN})|{_LEAP_YEAR_PATTERN}-02-29)"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

TYPE_PATTERNS = {
    "int": _integer_pattern(32),
    "bigint": _integer_pattern(64),
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}
