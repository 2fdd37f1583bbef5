"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import re

_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


def extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn (mod-10) checksum of a digit string."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    compact = text.replace(" ", "")
    if not 15 <= len(compact) <= 34:
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a nine-digit bank routing number (weights 3, 7 and 1)."""
    return (
        sum(int(digit) * weight for digit, weight in zip(text, (3, 7, 1) * 3)) % 10 == 0
    )


def is_health_number(text: str) -> bool:
    """Validate the mod-11 checksum of a ten-digit patient number (weights 10 down to 1)."""
    weighted = zip(extract_digits(text), range(10, 0, -1))
    return sum(int(digit) * weight for digit, weight in weighted) % 11 == 0


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial numbers are all in ranges that can be issued."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3
