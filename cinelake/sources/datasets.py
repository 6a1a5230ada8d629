"""Schemas for the seven datasets in a delivery and for the other raw tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """The table name and schema of a daily dump. Columns are in file order and all are nullable."""

    name: str
    schema: StructType

    @property
    def source_name(self) -> str:
        """The upstream dataset name, such as ``title.akas``."""
        return self.name.replace("_", ".")

    @property
    def file_name(self) -> str:
        """The dump's file name within a delivery."""
        return f"{self.source_name}.tsv.gz"

    @property
    def header(self) -> str:
        """The expected header line."""
        return "\t".join(self.schema.names)

    @property
    def key(self) -> list[str]:
        """The expected primary key: the first column, plus ``ordering`` if present."""
        return [
            name
            for name in self.schema.names
            if name in (self.schema.names[0], "ordering")
        ]


# The published schemas of the dumps.
DATASETS = (
    Dataset(
        "name_basics",
        _build_schema(
            nconst=TEXT,
            primaryName=TEXT,
            birthYear=INT,
            deathYear=INT,
            primaryProfession=TEXT,
            knownForTitles=TEXT,
        ),
    ),
    Dataset(
        "title_akas",
        _build_schema(
            titleId=TEXT,
            ordering=INT,
            title=TEXT,
            region=TEXT,
            language=TEXT,
            types=TEXT,
            attributes=TEXT,
            isOriginalTitle=INT,
        ),
    ),
    Dataset(
        "title_basics",
        _build_schema(
            tconst=TEXT,
            titleType=TEXT,
            primaryTitle=TEXT,
            originalTitle=TEXT,
            isAdult=INT,
            startYear=INT,
            endYear=INT,
            runtimeMinutes=INT,
            genres=TEXT,
        ),
    ),
    Dataset("title_crew", _build_schema(tconst=TEXT, directors=TEXT, writers=TEXT)),
    Dataset(
        "title_episode",
        _build_schema(
            tconst=TEXT, parentTconst=TEXT, seasonNumber=INT, episodeNumber=INT
        ),
    ),
    Dataset(
        "title_principals",
        _build_schema(
            tconst=TEXT,
            ordering=INT,
            nconst=TEXT,
            category=TEXT,
            job=TEXT,
            characters=TEXT,
        ),
    ),
    Dataset(
        "title_ratings", _build_schema(tconst=TEXT, averageRating=DOUBLE, numVotes=INT)
    ),
)
DATASET_NAMES = tuple(dataset.name for dataset in DATASETS)


def find_dataset(name: str) -> Dataset:
    """Look up a dataset by table name or source name. Raise ``ValueError`` if the name is unknown."""
    for dataset in DATASETS:
        if name in (dataset.name, dataset.source_name):
            return dataset
    raise ValueError(
        f"Unknown dataset {name!r}; expected one of {', '.join(DATASET_NAMES)}"
    )


RAW_SCHEMAS = {
    **{dataset.name: dataset.schema for dataset in DATASETS},
    "title_basics_prior": find_dataset("title_basics").schema,
    "rating_history": _build_schema(
        tconst=TEXT,
        averageRating=DOUBLE,
        numVotes=INT,
        dumpDate=DateType(),
        loadedAt=TimestampNTZType(),
    ),
    "dump_lines": _build_schema(
        lineId=LongType(),
        fileId=LongType(),
        sourceName=TEXT,
        lineNumber=INT,
        lineText=TEXT,
    ),
}
