import sys

from linkrank.cli import main

main(sys.argv[1:])
