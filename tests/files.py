"""Small synthetic CSV inputs and a helper for writing test files."""

from pathlib import Path

MOVIES_CSV = """movieId,title,genres
1,"Harbor, The (1994)",Drama|War
2,"Say ""Hi"" (2001)",Comedy|Drama
3,Café Noir (2001),(no genres listed)
4,Unseen (1999),Drama
"""
RATING_HEADER = "userId,movieId,rating,timestamp\n"
RATINGS_CSV = f"""{RATING_HEADER}1,1,4.5,1000000000
1,2,3.0,1000000060
2,1,2.0,1000000120
2,1,5.0,1000000180
2,3,0.5,1000000240
3,99,4.0,1000000300
"""


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)
