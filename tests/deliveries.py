"""A tiny delivery, with a bar for every tab. All of it is made up for the tests, the damage included."""

from pathlib import Path

from cinelake.sources.datasets import find_dataset
from tests.support import write_lines

SAMPLE_LINES = {
    "name_basics": [
        "nm1|Ann Example|1970|\\N|actress,writer|tt01,tt02",
        "nm2|\\N|\\N|\\N|\\N|\\N",
    ],
    "title_akas": [
        "tt01|1|Alfa|NA|\\N|display|\\N|0",
        "tt01|2|Alpha|\\N|\\N|original|\\N|1",
    ],
    "title_basics": [
        "tt01|movie|Alpha|Alpha|0|1999|\\N|125|Drama,Comedy",
        "tt02|tvSeries|Beta|Beta|0|2001|2004|\\N|Drama",
        "tt03|short|Gamma|Gamma|0|1999|\\N|9|Short",
        "tt04|video|Delta|\\N|0|\\N|\\N|60|\\N",
        'tt05|tvMovie|"Echo|Echo|0|2003|\\N|95|Comedy',
        "tt06|tvMiniSeries|Foxtrot|Foxtrot|1|2005|2006|240|Drama, Crime",
        "tt07|movie|Golf|Golf|0|1999|\\N|12.5|Crime",
        "tt08|Movie|Hotel|Hotel|0|2000|\\N|100|Drama",
        "\\N|movie|India|India|0|2000|\\N|100|Drama",
        "tt10|movie|Juliet|Juliet|0|2010|\\N|90|Drama",
        "tt11|\\N|Kilo|Kilo|0|2010|\\N|90|Drama",
    ],
    "title_crew": ["tt01|nm3,,nm3|\\N"],
    "title_episode": ["tt20|tt02|1|1", "tt21|tt02|\\N|\\N"],
    "title_principals": [
        'tt01|1|nm1|actor|\\N|["Self"]',
        "tt01|2|nm2|actress|\\N|\\N",
        "tt01|3|nm3|director|\\N|\\N",
        "tt02|1|nm4|archive_footage|\\N|\\N",
        "tt02|2|nm5|\\N|\\N|\\N",
        "tt02|\\N|nm6|Actor|\\N|\\N",
    ],
    "title_ratings": [
        "tt01|7.5|100",
        "tt02|\\N|5",
        "tt03|6.0|1",
        "tt04|5.5|\\N",
        "tt05|4.0|9",
        "tt06|8.0|70",
        "tt07|3.0|2",
        "tt99|9.9|1",
        "\\N|1.0|1",
    ],
}


def write_dump(
    output_dir: Path, dataset_name: str, lines: list[str] | None = None
) -> str:
    """Write one dump with its header, and return its path."""
    dataset = find_dataset(dataset_name)
    return write_lines(
        output_dir / dataset.file_name,
        [dataset.header, *(SAMPLE_LINES[dataset_name] if lines is None else lines)],
    )


def write_all_dumps(output_dir: Path) -> str:
    for dataset_name in SAMPLE_LINES:
        write_dump(output_dir, dataset_name)
    return str(output_dir)
