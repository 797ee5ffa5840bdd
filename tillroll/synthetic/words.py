"""Word lists for generating synthetic data. Names do not refer to real people."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from tillroll.functions.text import NO_SIZE

FIRST_NAMES = """
    Adaeze Aiko Alejandro Amara Anders Anika Arjun Beatriz Bilal Camille Chen Dario Dmitri Elif
    Emeka Esther Farah Finn Gwen Hana Hugo Idris Imani Ines Jamal Joon Kaito Katya Lars Leila Lucia
    Malik Marek Mei Nadia Niamh Noor Omar Oskar Paloma Priya Quentin Rafael Rosa Sana Soren Tariq
    Thandi Uma Viktor Wren Ximena Yara Yusuf Zofia
""".split()

# Surnames, streets and cities combine a stem with a suffix, giving hundreds of values each.
NAME_STEMS = """
    Alder Ash Birch Bram Clay Cold Dun Elder Fair Fern Glen Green Hart Hazel Holl Ives Kings Lang
    Lark Marsh Mill North Oak Pen Red Rook Rush Sand Stan Thorn Wake West Whit Win Wood
""".split()
SURNAME_SUFFIXES = (
    "by combe croft er field ham hurst ley low man more son stone well worth".split()
)
CITY_SUFFIXES = (
    "borough bridge bury dale ford gate haven mouth port stead ton wick".split()
)
STREET_TYPES = "Avenue Close Court Crescent Drive Lane Place Road Square Street Terrace Way".split()

# The top-level domain "example" is reserved, so mail to these domains is undeliverable.
MAIL_DOMAINS = ("mail.example", "home.example", "work.example", "web.example")

# Syllables have a fixed length, so different sequences never produce the same word.
SYLLABLES = "ba ce di fo gu ha ji ka le mi no pu ra se ti vo wu xa ye zi".split()

STOCK_UNITS = ("kg", "liters", "units")
STAPLES = (
    "Bread Flour",
    "Semolina",
    "Dried Yeast",
    "Sea Salt",
    "Olive Oil",
    "Crushed Tomatoes",
    "Fior di Latte",
    "Ricotta",
    "Gorgonzola",
    "Pecorino",
    "Spicy Salami",
    "Prosciutto",
    "Anchovies",
    "Artichoke Hearts",
    "Aubergine",
    "Capers",
    "Rocket",
    "Spinach",
    "Oregano",
    "Chilli Flakes",
    "Potatoes",
    "Eggs",
    "Whole Milk",
    "Cocoa",
    "Blood Oranges",
)


@dataclass(frozen=True)
class MenuSection:
    """A menu category with its dishes, available sizes and price range."""

    category: str
    dishes: tuple[str, ...]
    sizes: tuple[str, ...] = (NO_SIZE,)
    lowest_price: Decimal = Decimal("1.50")
    highest_price: Decimal = Decimal("8.00")


CATALOGUE = (
    MenuSection(
        "Pizza",
        (
            "Marinara",
            "Diavola",
            "Capricciosa",
            "Napoletana",
            "Ortolana",
            "Fiorentina",
            "Boscaiola",
            "Pugliese",
            "Bianca",
        ),
        sizes=("Small", "Medium", "Large"),
        lowest_price=Decimal("3.00"),
        highest_price=Decimal("22.00"),
    ),
    MenuSection(
        "Drink",
        ("Orange Soda", "Ginger Ale", "Apple Juice", "Chinotto", "Still Water"),
        sizes=("330ml", "500ml", "1L"),
    ),
    MenuSection("Side", ("Focaccia", "Arancini", "Potato Wedges", "Rocket Salad")),
    MenuSection("Dessert", ("Panna Cotta", "Cannoli", "Lemon Sorbet")),
)
CATALOGUE_SIZE = sum(len(section.dishes) for section in CATALOGUE)
