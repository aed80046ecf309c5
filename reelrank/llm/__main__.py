from reelrank import cli
from reelrank.llm import jobs

cli.main(offered=cli.discover_commands([jobs]))
