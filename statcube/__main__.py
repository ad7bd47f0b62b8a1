from statcube.cli import main

main()
