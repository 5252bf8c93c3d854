"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress

_DOUBLED_DIGIT_SUMS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in the text as integers."""
    return [int(character) for character in text if "0" <= character <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    """Check whether the last digit is a valid Luhn check digit."""
    return (
        sum(digits[-1::-2])
        + sum(_DOUBLED_DIGIT_SUMS[digit] for digit in digits[-2::-2])
    ) % 10 == 0


def is_card(text: str) -> bool:
    """Validate a payment card number: 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    """Validate a full phone number: 10 to 15 digits."""
    return 10 <= len(extract_digits(text)) <= 15


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and mod-97 checksum, ignoring spaces."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Check whether the text is a well-formed IPv6 address."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_social_security_number(text: str) -> bool:
    """Validate a US SSN: no part is all zeros, and the area is below 900 and not 666."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
