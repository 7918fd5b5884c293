"""State lookup table (one row per code), with a built-in default for deployments that do not supply one."""

from pyspark.sql import DataFrame, SparkSession

from lanewright.operators.reshape import create_literal_df

# Postal codes and names of the US states, the District of Columbia and the inhabited US territories.
_UNITED_STATES = """
    AL Alabama, AK Alaska, AZ Arizona, AR Arkansas, CA California, CO Colorado, CT Connecticut, DE Delaware,
    FL Florida, GA Georgia, HI Hawaii, ID Idaho, IL Illinois, IN Indiana, IA Iowa, KS Kansas, KY Kentucky,
    LA Louisiana, ME Maine, MD Maryland, MA Massachusetts, MI Michigan, MN Minnesota, MS Mississippi, MO Missouri,
    MT Montana, NE Nebraska, NV Nevada, NH New Hampshire, NJ New Jersey, NM New Mexico, NY New York,
    NC North Carolina, ND North Dakota, OH Ohio, OK Oklahoma, OR Oregon, PA Pennsylvania, RI Rhode Island,
    SC South Carolina, SD South Dakota, TN Tennessee, TX Texas, UT Utah, VT Vermont, VA Virginia, WA Washington,
    WV West Virginia, WI Wisconsin, WY Wyoming, DC District of Columbia, AS American Samoa, GU Guam,
    MP Northern Mariana Islands, PR Puerto Rico, VI U.S. Virgin Islands
"""

# Postal codes and names of the Canadian provinces and territories.
_CANADA = """
    AB Alberta, BC British Columbia, MB Manitoba, NB New Brunswick, NL Newfoundland and Labrador,
    NT Northwest Territories, NS Nova Scotia, NU Nunavut, ON Ontario, PE Prince Edward Island, QC Quebec,
    SK Saskatchewan, YT Yukon
"""


def north_american_states(spark: SparkSession) -> DataFrame:
    """Return ``state_code``, ``state_name`` and ``country`` for the United States and Canada."""
    rows = [
        (*entry.strip().split(" ", 1), country)
        for country, entries in (("US", _UNITED_STATES), ("CA", _CANADA))
        for entry in entries.split(",")
    ]
    return create_literal_df(
        spark, rows, "state_code STRING, state_name STRING, country STRING"
    )


def get_state_name_lookup(states: DataFrame) -> DataFrame:
    """Return the code and name of each state whose code is valid in a lane (two uppercase letters)."""
    return states.where("state_code RLIKE '^[A-Z]{2}$'").select(
        "state_code", "state_name"
    )
