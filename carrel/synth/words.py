"""Word lists for synthetic data generation."""

GIVEN_NAMES = (
    "Adela",
    "Basilio",
    "Celia",
    "Dario",
    "Edith",
    "Fermín",
    "Greta",
    "Hugo",
    "Inés",
    "Jonas",
    "Karin",
    "Lázaro",
    "Mabel",
    "Néstor",
    "Olive",
    "Percy",
    "Queta",
    "Rufus",
    "Selma",
    "Tobías",
)
FAMILY_NAMES = (
    "Albarrén",
    "Brackwell",
    "Cendoya",
    "Dunmarsh",
    "Escalzo",
    "Farrowby",
    "Galdeón",
    "Hollisk",
    "Irzueta",
    "Kestermoor",
    "Lumbral",
    "Marwick",
    "Novarés",
    "Oakhollow",
    "Pradosa",
    "Quillfeather",
)
TOWNS = (
    "Puerto Almena",
    "San Telmo del Alto",
    "Valdecierzo",
    "Eastmere",
    "Harrowgate Falls",
    "Low Tarn",
)
COUNTRIES = (
    "Argentina",
    "Canada",
    "Chile",
    "Colombia",
    "Ireland",
    "Mexico",
    "Spain",
    "United States",
)
PUBLISHERS = (
    "Ediciones Candil",
    "Tinta Austral",
    "Casa Lumbral",
    "Heron & Finch",
    "Larkspur Press",
    "Northlight",
)
STAFF_ROLES = ("circulation desk", "cataloguer", "branch manager")

CATEGORY_NAMES = (
    "Biography",
    "Children",
    "Comics",
    "Cooking",
    "Crime",
    "Drama",
    "Fantasy",
    "History",
    "Humour",
    "Music",
    "Nature",
    "Novels",
    "Poetry",
    "Science",
    "Sport",
    "Travel",
)

TITLE_SUBJECTS = {
    "es": (
        "La brújula",
        "El faro",
        "Las cartas",
        "El relojero",
        "La cosecha",
        "Los andenes",
        "El mapa",
    ),
    "en": (
        "The Compass",
        "The Lighthouse",
        "The Letters",
        "The Clockmaker",
        "The Harvest",
        "The Map",
    ),
}
TITLE_CONNECTORS = {"es": "de", "en": "of"}

REVIEW_TAGS = (
    "audiolibro",
    "clasico",
    "corto",
    "de-viaje",
    "en-familia",
    "ilustrado",
    "inquietante",
    "lirico",
    "para-debatir",
    "primera-lectura",
    "saga",
    "tierno",
)

# A review comment is a topic followed by the verdict for its rating. Verdicts are ordered by rating, from 1 to 5.
COMMENT_TOPICS = {
    "es": (
        "El narrador",
        "El argumento",
        "El estilo",
        "El último capítulo",
        "El diálogo",
    ),
    "en": ("The narrator", "The plot", "The style", "The last chapter", "The dialogue"),
}
COMMENT_VERDICTS = {
    "es": (
        "es insufrible.",
        "me cansó.",
        "cumple sin más.",
        "está muy logrado.",
        "es una maravilla.",
    ),
    "en": (
        "is unbearable.",
        "wore me out.",
        "is passable.",
        "is well done.",
        "is a marvel.",
    ),
}
