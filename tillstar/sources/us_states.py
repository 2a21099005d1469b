"""Default US state coordinates, for use when no state points table is available."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.frames import create_small_df
from tillstar.schemas import STATE_POINTS

# Postal abbreviation, name, and approximate centroid (latitude, longitude) of the 50 states.
US_STATES = (
    ("AL", "Alabama", 32.806671, -86.791130),
    ("AK", "Alaska", 61.370716, -152.404419),
    ("AZ", "Arizona", 34.168218, -111.930907),
    ("AR", "Arkansas", 34.751927, -92.131378),
    ("CA", "California", 36.778259, -119.417931),
    ("CO", "Colorado", 39.550051, -105.782067),
    ("CT", "Connecticut", 41.603221, -73.087749),
    ("DE", "Delaware", 38.910832, -75.527670),
    ("FL", "Florida", 27.994402, -81.760254),
    ("GA", "Georgia", 32.157435, -82.907123),
    ("HI", "Hawaii", 19.896766, -155.582782),
    ("ID", "Idaho", 44.068202, -114.742041),
    ("IL", "Illinois", 40.633125, -89.398529),
    ("IN", "Indiana", 40.551217, -85.602364),
    ("IA", "Iowa", 41.878003, -93.097702),
    ("KS", "Kansas", 39.011902, -98.484246),
    ("KY", "Kentucky", 37.839333, -84.270018),
    ("LA", "Louisiana", 30.984298, -91.962333),
    ("ME", "Maine", 45.253783, -69.445469),
    ("MD", "Maryland", 39.045755, -76.641271),
    ("MA", "Massachusetts", 42.407211, -71.382437),
    ("MI", "Michigan", 44.314844, -85.602364),
    ("MN", "Minnesota", 46.729553, -94.685900),
    ("MS", "Mississippi", 32.354668, -89.398528),
    ("MO", "Missouri", 37.964253, -91.831833),
    ("MT", "Montana", 46.879682, -110.362566),
    ("NE", "Nebraska", 41.492537, -99.901813),
    ("NV", "Nevada", 38.802610, -116.419389),
    ("NH", "New Hampshire", 43.193852, -71.572395),
    ("NJ", "New Jersey", 40.058324, -74.405661),
    ("NM", "New Mexico", 34.519940, -105.870090),
    ("NY", "New York", 43.299428, -74.217933),
    ("NC", "North Carolina", 35.759573, -79.019300),
    ("ND", "North Dakota", 47.551493, -101.002012),
    ("OH", "Ohio", 40.417287, -82.907123),
    ("OK", "Oklahoma", 35.007752, -97.092877),
    ("OR", "Oregon", 43.804133, -120.554201),
    ("PA", "Pennsylvania", 41.203322, -77.194525),
    ("RI", "Rhode Island", 41.580095, -71.477429),
    ("SC", "South Carolina", 33.836081, -81.163725),
    ("SD", "South Dakota", 43.969515, -99.901813),
    ("TN", "Tennessee", 35.517491, -86.580447),
    ("TX", "Texas", 31.968599, -99.901813),
    ("UT", "Utah", 39.320980, -111.093731),
    ("VT", "Vermont", 44.558803, -72.577841),
    ("VA", "Virginia", 37.431573, -78.656894),
    ("WA", "Washington", 47.751074, -120.740139),
    ("WV", "West Virginia", 38.597626, -80.454903),
    ("WI", "Wisconsin", 43.784440, -88.787868),
    ("WY", "Wyoming", 43.075968, -107.290284),
)


def create_us_state_points(spark: SparkSession) -> DataFrame:
    """Create a state points DataFrame for the 50 US states."""
    return create_small_df(spark, US_STATES, STATE_POINTS)
